"""Near-duplicate clustering using MinHash LSH with tensored banding. Every match is verified on the full shingle sets.

Standard banding computes separate minhashes for each hash table. Here they are computed for a few small collections,
and each pair of collections forms the key of one table (Andoni and Indyk, 2006; Christiani, "Fast Locality-Sensitive
Hashing Frameworks", 2019). Hundreds of tables therefore need only about the square root of that many minhashes.

Sets that share a bucket are candidates, but buckets are never self-joined:

1. Each set is compared with one hub, the most central set in most of its buckets. This connects almost every cluster.
2. In a bucket that still has several classes, the few sets outside the largest class (the outsiders) are compared
   with all the others.
3. A skewed bucket with too many outsiders, typically caused by a shared passage, is split by prefix filtering on its
   sets' rarest shingles. This loses no matches and separates sets that have only the passage in common. The remaining
   candidates are compared in tiles, which emit only the edges that merge two classes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, expr, lit

from supplymart.llm import arrays, jaccard, prefixes, shingles, spanning
from supplymart.llm.distinct_sets import DistinctSets, with_class_id
from supplymart.operators.graphs import connected_components
from supplymart.operators.shuffles import skew_safe_join
from supplymart.workspace import scratch_tables, store

MAX_MISS_PROBABILITY = 1e-6
MAX_COLLECTIONS = 48
MAX_OUTSIDERS = 8
# Above this many outsiders per bucket, searching for a set's match costs more than sending the set to a tile.
CHEAP_SEARCH = 256


@dataclass(frozen=True)
class Banding:
    """LSH parameters: ``n_collections`` collections of ``collection_size`` minhashes, one table per collection pair."""

    n_collections: int
    collection_size: int
    seed: int = 0

    @classmethod
    def for_threshold(
        cls, threshold: float, max_miss_probability: float = MAX_MISS_PROBABILITY
    ) -> "Banding":
        """Choose the longest keys (up to six minhashes), then the fewest tables, within ``max_miss_probability``."""
        candidates = (
            cls(count, size)
            for size in (3, 2, 1)
            for count in range(2, MAX_COLLECTIONS + 1)
        )
        for banding in candidates:
            if banding.miss_probability(threshold) <= max_miss_probability:
                return banding
        raise ValueError(
            f"A threshold of {threshold} is too low for banding; use jaccard.similarity_classes"
        )

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets share no bucket, i.e. collide in fewer than two collections."""
        collision_prob = similarity**self.collection_size
        n_others = self.n_collections - 1
        return (1 - collision_prob) ** n_others * (1 + n_others * collision_prob)

    def half_keys(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return one combined hash of the minhashes per set (row) and collection (column). Empty sets get zeros."""
        shape = (self.n_collections, self.collection_size)
        non_empty = np.diff(bounds) > 0
        multipliers = arrays.mix64(
            np.arange(np.prod(shape)) + (self.seed << 32)
        ).reshape(shape) | np.uint64(1)
        keys = np.zeros((len(non_empty), self.n_collections), np.uint64)
        permuted = np.empty_like(hashes)
        for collection, collection_multipliers in enumerate(multipliers):
            for multiplier in collection_multipliers:
                minhashes = np.minimum.reduceat(
                    np.multiply(hashes, multiplier, out=permuted),
                    bounds[:-1][non_empty],
                )
                keys[non_empty, collection] = arrays.mix64(
                    keys[non_empty, collection] ^ minhashes
                )
        return keys


def duplicate_classes(
    docs: DataFrame,
    threshold: float = jaccard.THRESHOLD,
    width: int = jaccard.SHINGLE_WORDS,
    banding: Banding | None = None,
    max_outsiders: int = MAX_OUTSIDERS,
) -> DataFrame:
    """Cluster near-duplicate documents.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest id in its connected component)
    and ``kept`` (true for the document with that id).

    Documents match when the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``. There
    are no false positives. By default, the false negative rate is at most one in a million at the threshold and far
    lower for more similar pairs. ``max_outsiders`` only selects how a bucket is resolved; it never drops candidates.

    Null, empty and blank texts have no shingles and match nothing. Long texts are not truncated. Rows that share an
    id are treated as one document, represented by their largest set, and rows with a null id are dropped. Other
    columns are ignored. Empty input produces empty output.
    """
    ratio = shingles.threshold_to_fraction(threshold)
    banding = banding or Banding.for_threshold(threshold)
    with scratch_tables(docs.sparkSession, "minhash") as keep:
        corpus = DistinctSets.of(docs, width, _build_sketch(banding), keep)
        entries = keep(_find_shared_buckets(corpus.sets, keep))
        hub_components = keep(
            connected_components(_confirm(_hub_pairs(entries), corpus, ratio))
        )

        unresolved = keep(
            _find_mixed_buckets(
                with_class_id(entries.select("bucket", "set_id"), hub_components), keep
            )
        )
        is_skewed = col("n_outsiders") > max_outsiders
        if unresolved.filter(is_skewed).isEmpty():
            edges = _confirm(_generate_outsider_pairs(unresolved), corpus, ratio)
        else:
            skewed_ids = keep(unresolved.filter(is_skewed).select("set_id").distinct())
            # Pairs with both sets in skewed buckets are handled by _pairs_in_crowds, even if they share other buckets.
            remaining = skew_safe_join(
                unresolved.filter(~is_skewed),
                skewed_ids.withColumn("in_crowd", lit(True)),
                "set_id",
                "left",
            )
            pairs = _generate_outsider_pairs(
                remaining, "in_crowd_a IS NULL OR in_crowd_b IS NULL"
            )
            edges = _confirm(pairs, corpus, ratio).union(
                _pairs_in_crowds(skewed_ids, corpus, hub_components, ratio)
            )

        classes = with_class_id(
            corpus.documents, connected_components(edges.union(hub_components))
        )
        components = classes.selectExpr(
            "doc_id", "n_shingles", "class_id AS component_id"
        )
        return store(
            components.withColumn("kept", col("doc_id") == col("component_id"))
        )


def _build_sketch(banding: Banding) -> shingles.Sketch:
    def compute_sketch(hashes: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
        return {
            "half_keys": arrays.matrix_to_list_array(banding.half_keys(hashes, bounds)),
            "parity": arrays.matrix_to_list_array(
                shingles.compute_parity_bitmaps(hashes, bounds)
            ),
        }

    return shingles.Sketch(
        compute_sketch, "half_keys array<bigint>, parity array<bigint>"
    )


def _find_shared_buckets(
    sets: DataFrame, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``bucket``, ``set_id`` and the bucket's ``hub`` for every bucket with at least two sets.

    A table key can only collide if both of its halves do, so half keys unique to one set are dropped before pairing.
    The hub is the set whose half keys are most widely shared, as it is closest to the centre of its cluster.
    """
    half_keys = sets.selectExpr("set_id", "explode(half_keys) AS half")
    shared_halves = skew_safe_join(
        half_keys, half_keys.groupBy("half").count().filter("count > 1"), "half"
    )
    halves_per_set = shared_halves.groupBy("set_id").agg(
        expr("sort_array(collect_list(half)) AS halves"),
        expr("sum(count) + pmod(xxhash64(set_id), 1048576) / 1048576 AS centrality"),
    )
    first_halves = keep(halves_per_set.filter("size(halves) > 1")).selectExpr(
        "*", "posexplode(halves) AS (place, first)"
    )
    half_pairs = first_halves.selectExpr(
        "*", "explode(slice(halves, place + 2, size(halves))) AS second"
    )
    entries = half_pairs.selectExpr(
        "xxhash64(first, second) AS bucket", "set_id", "centrality"
    )
    buckets = entries.groupBy("bucket").agg(
        expr("max_by(set_id, centrality) AS hub"), expr("count(*) AS n_sets")
    )
    return skew_safe_join(
        entries.drop("centrality"),
        buckets.filter("n_sets > 1").drop("n_sets"),
        "bucket",
    )


def _hub_pairs(entries: DataFrame) -> DataFrame:
    hub_counts = entries.filter("set_id <> hub").groupBy("set_id", "hub").count()
    return (
        hub_counts.groupBy("set_id")
        .agg(expr("max_by(hub, (count, hub))"))
        .toDF("a", "b")
    )


def _find_mixed_buckets(
    entries: DataFrame, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return entries of multi-class buckets, with the largest class (``main_class``) and the count of sets outside it.

    Ties go to the highest class id, so buckets containing the same sets choose the same main class.
    """
    bucket_stats = (
        entries.groupBy("bucket", "class_id")
        .count()
        .groupBy("bucket")
        .agg(
            expr("max_by(class_id, (count, class_id)) AS main_class"),
            expr("sum(count) - max(count) AS n_outsiders"),
        )
    )
    return skew_safe_join(
        entries, keep(bucket_stats.filter("n_outsiders > 0")), "bucket"
    )


def _generate_outsider_pairs(
    entries: DataFrame, condition: Column | str = "true"
) -> DataFrame:
    """Return the distinct pairs of each outsider with the sets of other classes in its buckets.

    ``condition`` can refer to the columns of each side with the suffixes ``_a`` and ``_b``.
    """
    left, right = (
        side.select(
            "bucket",
            *(col(name).alias(name + suffix) for name in side.drop("bucket").columns),
        )
        for side, suffix in (
            (entries, "_a"),
            (entries.filter("class_id <> main_class"), "_b"),
        )
    )
    is_canonical_order = expr("class_id_a = main_class_a OR class_id_a < class_id_b")
    pairs = (
        skew_safe_join(left, right, "bucket")
        .filter(is_canonical_order)
        .filter(condition)
    )
    return pairs.selectExpr(
        "least(set_id_a, set_id_b) AS a", "greatest(set_id_a, set_id_b) AS b"
    ).distinct()


def _pairs_in_crowds(
    skewed_ids: DataFrame, corpus: DistinctSets, components: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return verified spanning edges that connect the classes of ``skewed_ids`` just as all their matches would."""
    sets = corpus.fetch(skewed_ids)
    shared_prefixes = corpus.keep(prefixes.find_shared_prefixes(sets, ratio))
    postings = with_class_id(
        shared_prefixes.withColumnRenamed("shingle", "bucket"), components
    )
    mixed_entries = corpus.keep(
        _find_mixed_buckets(postings, corpus.keep).join(
            _select_sketches(corpus), "set_id"
        )
    )
    return spanning.find_spanning_edges(
        corpus.keep(_find_candidate_sets(mixed_entries, ratio, corpus.keep)),
        sets,
        ratio,
    )


def _find_candidate_sets(
    entries: DataFrame, ratio: Fraction, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return, per ``main_class``, the sets that may match a set of another class in any of its buckets.

    One cluster fills several large buckets with mostly the same sets. Searching each bucket would cost more than
    comparing the sets once in tiles, so they are filtered only by their size bound (``reach``). The cost estimate
    only selects the strategy; both strategies are exact.
    """
    is_large = col("n_outsiders") > CHEAP_SEARCH
    n_pairs_sql = "approx_count_distinct(set_id) * approx_count_distinct(IF(class_id = main_class, NULL, set_id))"
    class_stats = (
        entries.filter(is_large)
        .groupBy("main_class")
        .agg(
            expr(f"2 * sum(n_outsiders) >= {n_pairs_sql} AS is_dense"),
            expr("min(size) AS least_size"),
            expr("max(reach) AS most_reach"),
        )
    )
    with_stats = skew_safe_join(entries, keep(class_stats), "main_class", "left")
    skip_search = is_large & col("is_dense")
    size_filtered = with_stats.filter(skip_search).filter(
        "least_size <= reach AND size <= most_reach"
    )
    search_filtered = _filter_candidate_entries(with_stats.filter(~skip_search), ratio)
    return (
        size_filtered.union(search_filtered)
        .select("main_class", "class_id", "set_id", "size")
        .distinct()
    )


def _filter_candidate_entries(entries: DataFrame, ratio: Fraction) -> DataFrame:
    """Keep entries whose bucket has a candidate from another class that passes the positional and bitmap filters.

    The semi join stops at a set's first such candidate, and sets of the main class probe only the outsiders.
    """
    probes = entries.selectExpr("*", "class_id = main_class AS for_main")
    targets = entries.selectExpr(
        "*",
        "explode(IF(class_id = main_class, array(false), array(false, true))) AS for_main",
    )
    left, right = (
        side.toDF(*(name + suffix for name in side.columns))
        for side, suffix in ((probes, "_a"), (targets, "_b"))
    )
    join_condition = expr(
        "bucket_a = bucket_b AND for_main_a = for_main_b AND class_id_a <> class_id_b"
    )
    within_size_bounds = expr("size_a <= reach_b AND size_b <= reach_a")
    matched = left.join(
        right,
        join_condition & within_size_bounds & shingles.passes_bitmap_filter(ratio),
        "left_semi",
    )
    return matched.toDF(*probes.columns).drop("for_main")


def _select_sketches(corpus: DistinctSets) -> DataFrame:
    return corpus.sets.selectExpr("set_id", "n_shingles AS size", "parity")


def _confirm(pairs: DataFrame, corpus: DistinctSets, ratio: Fraction) -> DataFrame:
    """Return the pairs (``a``, ``b``) whose exact Jaccard similarity is at least ``ratio``.

    Full shingle sets are fetched only for pairs that pass the parity bitmap filter.
    """
    pairs = corpus.keep(
        shingles.filter_candidate_pairs(pairs, _select_sketches(corpus), ratio)
    )
    if pairs.isEmpty():
        return pairs
    sets = corpus.fetch(pairs.selectExpr("explode(array(a, b)) AS set_id"))
    for side in "ab":
        pairs = skew_safe_join(
            pairs,
            sets.selectExpr(f"set_id AS {side}", f"shingles AS shingles_{side}"),
            side,
        )
    overlap = F.size(array_intersect("shingles_a", "shingles_b")).cast("bigint")
    total_size = expr("bigint(size(shingles_a)) + size(shingles_b)")
    return pairs.filter(
        overlap * (ratio.denominator + ratio.numerator) >= total_size * ratio.numerator
    ).select("a", "b")
