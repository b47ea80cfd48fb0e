"""Exact near-duplicate clustering using a grouped prefix-filter join on word shingles.

Two documents match when the Jaccard similarity of their shingle sets meets a threshold. If all sets are ordered
rarest shingle first, matching sets must share a shingle within short prefixes. Sets with the same size and prefix
pass or fail every filter together, so they are filtered as one group, and only the group pairs that pass are
expanded and verified (Bouros, Ge and Mamoulis, "Spatio-Textual Similarity Joins", 2012).

Five optimisations keep the cost proportional to the corpus size without losing any matches:

- Documents with identical sets are deduplicated to one representative.
- A document whose prefix contains only shingles unique to it is pruned before the join.
- Shingles that occur in exactly the same sets, such as those of a shared passage, become one weighted token.
- Every group is first compared with one hub per token. After that, only pairs that would merge two different
  classes are generated, so a large cluster of near-duplicates is never self-joined.
- A pair's sets are fetched only if it passes a filter on two small bitmaps.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    max_by,
    row_number,
    struct,
    to_json,
)

from supplymart.llm import shingles, tasks
from supplymart.llm.distinct_sets import DistinctSets, with_class_id
from supplymart.operators.graphs import connected_components
from supplymart.operators.shuffles import broadcast_if_small, skew_safe_join
from supplymart.workspace import scratch_tables, store

SHINGLE_WORDS = 5
THRESHOLD = 0.75

# Length and positional filters: neither side's size may exceed the other's maximum matching size (its reach).
_LENGTH_FILTER = "size <= other_reach AND other_size <= reach"


def similarity_classes(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``n_shingles`` and ``component_id``, the smallest id in its connected component, for each ``doc_id``.

    ``set_id`` is the smallest id with an identical set, and ``n_rows`` counts the input rows with this id.
    The threshold is inclusive. A null, empty or blank text has no shingles and matches nothing; long texts are
    not truncated. Rows that share an id are one document, represented by their largest set. Rows with a null id
    cannot be referenced in a pair and are dropped. Other columns are ignored; empty input gives empty output.
    """
    with scratch_tables(docs.sparkSession, "similarity") as materialize:
        documents, index = index_corpus(docs, threshold, width, materialize)
        hub_components, cross_edges = index.families_and_bridges()
        classes = with_class_id(
            documents,
            hub_components,
            *([] if cross_edges.isEmpty() else [connected_components(cross_edges)]),
        )
        return store(
            classes.selectExpr(
                "doc_id", "n_shingles", "class_id AS component_id", "set_id", "n_rows"
            )
        )


def find_similar_pairs(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return every matching pair of distinct sets: their ``set_id`` values ``a`` < ``b``, and their ``similarity``.

    Edge cases are handled as in ``similarity_classes``, which also gives each document's ``set_id``. Prefer that
    function where the classes are enough, because a cluster of near-duplicates has a quadratic number of pairs.
    """
    with scratch_tables(docs.sparkSession, "similarity") as materialize:
        _, index = index_corpus(docs, threshold, width, materialize)
        matches = index.verify(
            index.pairs_across(index.members.withColumn("class_id", col("set_id")))
        )
        return store(
            matches.selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "similarity")
        )


def count_similar_documents(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``n_links``, the number of other documents that each ``doc_id`` matches, including exact duplicates.

    Matches are counted without enumerating them. Sets that differ only in their unique shingles share a representative,
    and a match with it counts once for each of their documents. Edge cases are handled as in ``similarity_classes``.
    """
    with scratch_tables(docs.sparkSession, "similarity") as materialize:
        documents, index = index_corpus(docs, threshold, width, materialize)
        set_counts = materialize(
            documents.groupBy("set_id").agg(count("*").alias("copies"))
        )
        indexed_sets = set_counts.join(index.members, "set_id")
        aggregations = F.min("set_id").alias("set_id"), F.sum("copies").alias("n_docs")
        representatives = materialize(
            indexed_sets.groupBy("group_id", "shape").agg(*aggregations)
        )
        candidate_pairs = index.pairs_across(
            representatives.withColumn("class_id", col("set_id"))
        ).select("a", "b")
        # Only shared tokens are compared, so a self-pair shows whether two sets with the same shape match.
        matches = index.verify(
            candidate_pairs.union(representatives.select("set_id", "set_id"))
        )
        directed_edges = matches.selectExpr(
            "explode(array_distinct(array(a, b))) AS envoy",
            "IF(envoy = a, b, a) AS set_id",
        )
        neighbour_counts = (
            skew_safe_join(directed_edges, representatives, "set_id")
            .groupBy("envoy")
            .agg(
                expr("sum(n_docs) AS n_reached"),
                expr("bool_or(set_id = envoy) AS reaches_own"),
            )
        )
        by_shape = representatives.selectExpr("shape", "set_id AS envoy").join(
            neighbour_counts, "envoy"
        )
        by_set = skew_safe_join(
            set_counts.join(index.members, "set_id", "left"), by_shape, "shape", "left"
        )
        match_counts = by_set.selectExpr(
            "set_id",
            "coalesce(n_reached, 0) + IF(reaches_own, 0, copies) - 1 AS n_links",
        )
        return store(
            skew_safe_join(documents, match_counts, "set_id").select(
                "doc_id", "n_links"
            )
        )


def deduplicate_documents(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the row with the smallest id in each similarity class. Rows with a null id are preserved.

    Among rows that share an id, keep the one whose shingle set represented them in the join.
    """
    classes = similarity_classes(docs, threshold, width)
    excluded_ids = classes.filter("doc_id <> component_id OR n_rows > 1").select(
        "doc_id"
    )
    duplicate_ids = classes.filter("doc_id = component_id AND n_rows > 1").select(
        "doc_id"
    )
    row_struct = tasks.row_as_struct(docs)
    deduplicated = docs.join(
        broadcast_if_small(excluded_ids), "doc_id", "left_anti"
    ).select(row_struct)
    if not duplicate_ids.isEmpty():
        duplicate_rows = docs.join(
            broadcast_if_small(duplicate_ids), "doc_id", "left_semi"
        ).select("doc_id", "text", row_struct)
        largest_first = Window.partitionBy("doc_id").orderBy(
            desc("n_shingles"), desc("digest"), to_json("row")
        )
        ranked = shingles.with_set_summary(duplicate_rows, width).withColumn(
            "rank", row_number().over(largest_first)
        )
        deduplicated = deduplicated.union(ranked.filter("rank = 1").select("row"))
    return deduplicated.select("row.*")


def index_corpus(
    docs: DataFrame, threshold: float, width: int, materialize: Callable
) -> tuple[DataFrame, "PrefixIndex"]:
    """Return the document-to-set mapping and a prefix index of the sets that may share enough shingles to match."""
    threshold_ratio = shingles.threshold_to_fraction(threshold)
    corpus = DistinctSets.of(docs, width, shingles.SAMPLED_COUNT_SKETCH, materialize)
    shared_counts = shingles.count_shared_shingles(
        corpus.texts, width, corpus.documents.agg(F.sum("n_screened")).first()[0] or 0
    )
    max_overlap = expr("n_shingles - n_screened + coalesce(n_shared, 0)")
    is_candidate = (
        max_overlap * threshold_ratio.denominator
        >= col("n_shingles") * threshold_ratio.numerator
    )
    candidate_sets = corpus.fetch(
        materialize(
            corpus.sets.join(shared_counts, "doc_id", "left")
            .filter(is_candidate)
            .select("set_id")
        )
    )
    return corpus.documents, PrefixIndex.build(
        candidate_sets, threshold_ratio, materialize
    )


@dataclass(frozen=True)
class PrefixIndex:
    """The index tables for the prefix-filter join.

    ``sketches``   set_id, size, parity
    ``sets``       set_id, size, tokens, prefix: the sets that may have a match
    ``members``    set_id, shape, group_id: a group's id is its smallest set id. Sets with the same ``shape`` differ
                   only in their unique shingles, so they match the same sets.
    ``postings``   token, group_id, size, reach: one row for each token of a group's prefix. ``reach`` is the size
                   of the largest set that the group could match if this were the first token they shared.
    """

    threshold: Fraction
    keep: Callable[[DataFrame], DataFrame]
    sketches: DataFrame
    sets: DataFrame
    members: DataFrame
    postings: DataFrame

    @classmethod
    def build(
        cls,
        shingle_sets: DataFrame,
        threshold: Fraction,
        materialize: Callable[[DataFrame], DataFrame],
    ) -> "PrefixIndex":
        """Build the index from the sets returned by ``DistinctSets.fetch``."""
        sets = materialize(_with_prefixes(shingle_sets, threshold, materialize))
        sketches = materialize(
            sets.select("set_id", "size").join(
                shingle_sets.select("set_id", "parity"), "set_id"
            )
        )
        digest_sql = "unhex(sha2(to_json(struct(size, {})), 256))".format
        keyed_sets = sets.selectExpr(
            "set_id",
            f"{digest_sql('tokens')} AS shape",
            f"{digest_sql('prefix')} AS group_key",
        )
        group_ids = keyed_sets.groupBy("group_key").agg(
            F.min("set_id").alias("group_id")
        )
        members = materialize(
            skew_safe_join(keyed_sets, group_ids, "group_key").drop("group_key")
        )
        groups = sets.join(members.filter("set_id = group_id"), "set_id")
        return cls(
            threshold,
            materialize,
            sketches,
            sets,
            members,
            materialize(groups.selectExpr("group_id", "size", "inline(prefix)")),
        )

    def families_and_bridges(self) -> tuple[DataFrame, DataFrame]:
        """Return the ``set_id`` to ``class_id`` mapping from hub matches, and the edges (``a``, ``b``) between classes."""
        hub_components = self.keep(
            connected_components(self.verify(self.hub_pairs())).toDF(
                "set_id", "class_id"
            )
        )
        grouped_members = with_class_id(self.members, hub_components).groupBy(
            "group_id", "shape", "class_id"
        )
        representatives = self.keep(
            grouped_members.agg(F.min("set_id").alias("set_id"))
        )
        cross_edges = self.verify(self.pairs_across(representatives)).selectExpr(
            "class_id AS a", "other_class AS b"
        )
        return hub_components, self.keep(cross_edges)

    def hub_pairs(self) -> DataFrame:
        """Pair each set with its group's representative, and each group with its tokens' hubs (highest ``reach / size``)."""
        hub = struct(
            *[
                col(name).alias(f"other_{name}")
                for name in ("group_id", "size", "reach")
            ]
        )
        hub_score = struct(expr("reach / size"), -col("group_id"))
        hubs = (
            self.postings.groupBy("token")
            .agg(max_by(hub, hub_score).alias("hub"))
            .select("token", "hub.*")
        )
        group_pairs = (
            skew_safe_join(self.postings, hubs, "token")
            .filter(_LENGTH_FILTER)
            .select("group_id", "other_group_id")
        )
        return (
            group_pairs.union(self.members.select("set_id", "group_id"))
            .toDF("a", "b")
            .filter("a <> b")
            .distinct()
        )

    def pairs_across(self, members: DataFrame) -> DataFrame:
        """Return all set pairs (``a``, ``b``) with different ``class_id`` in ``members`` whose groups pass the filters."""
        postings = self.postings.join(
            members.select("group_id", "class_id").distinct(), "group_id"
        )
        # The smaller set of a pair must match a set of at least its own size, which shortens its prefix.
        smaller_postings = postings.filter("reach >= size").selectExpr(
            "token",
            "group_id AS other_group",
            "class_id AS other_class",
            "size AS other_size",
            "reach AS other_reach",
        )
        pair_filter = f"{_LENGTH_FILTER} AND (other_size < size OR other_size = size AND other_class < class_id)"
        class_bounds = smaller_postings.groupBy("token", "other_class").agg(
            F.min("other_size").alias("other_size"),
            F.max("other_reach").alias("other_reach"),
        )
        probes = skew_safe_join(postings, class_bounds, "token").filter(
            f"class_id <> other_class AND {pair_filter}"
        )
        candidates = skew_safe_join(
            probes.drop("other_size", "other_reach"),
            smaller_postings,
            ["token", "other_class"],
        ).filter(pair_filter)
        group_pairs = candidates.select(
            "group_id", "class_id", "other_group", "other_class"
        ).distinct()
        left_members = members.selectExpr("group_id", "class_id", "set_id AS a")
        right_members = members.selectExpr(
            "group_id AS other_group", "class_id AS other_class", "set_id AS b"
        )
        return skew_safe_join(
            skew_safe_join(group_pairs, left_members, ["group_id", "class_id"]),
            right_members,
            ["other_group", "other_class"],
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, with their Jaccard ``similarity``."""
        pairs = shingles.filter_candidate_pairs(pairs, self.sketches, self.threshold)
        for side in "ab":
            sets = self.sets.selectExpr(
                f"set_id AS {side}", f"size AS size_{side}", f"tokens AS tokens_{side}"
            )
            pairs = skew_safe_join(pairs, sets, side)
        weights_sql = "transform(array_intersect(tokens_a, tokens_b), token -> bigint(substring_index(token, '*', -1)))"
        overlaps = pairs.selectExpr(
            "*",
            f"explode(array(aggregate({weights_sql}, 0L, (x, y) -> x + y))) AS common",
        )
        union_size = expr("size_a + size_b - common")
        matches = overlaps.filter(
            col("common") * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )
        return matches.withColumn("similarity", col("common") / union_size).drop(
            "tokens_a", "tokens_b"
        )


def _with_prefixes(
    sets: DataFrame, threshold: Fraction, materialize: Callable
) -> DataFrame:
    """Encode each set as its shared tokens, and extract its prefix in rarest-first order."""
    set_shingles = sets.selectExpr(
        "set_id", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    shingle_stats = set_shingles.groupBy("shingle").agg(
        expr("count(*) AS frequency"), expr("bit_xor(xxhash64(set_id)) AS holders")
    )
    shingle_groups = shingle_stats.filter("frequency > 1").groupBy(
        "frequency", "holders"
    )
    tokens = materialize(
        shingle_groups.agg(
            expr("min(shingle) AS shingle"), expr("count(*) AS weight")
        ).drop("holders")
    )
    # Shingles unique to a set sort first, so the suffix starting at any token contains only shared shingles.
    suffix_weight_sql = "sum(weight) OVER (PARTITION BY set_id ORDER BY frequency DESC, shingle DESC ROWS UNBOUNDED PRECEDING)"
    max_match_size_sql = f"{suffix_weight_sql} * {threshold.numerator + threshold.denominator} div {threshold.numerator} - size"
    set_tokens = skew_safe_join(
        set_shingles, broadcast_if_small(tokens), "shingle"
    ).withColumn("reach", expr(max_match_size_sql))
    in_prefix = f"reach * {threshold.denominator} >= size * {threshold.numerator}"
    encoded_sets = set_tokens.groupBy("set_id", "size").agg(
        expr("sort_array(collect_list(concat(hex(shingle), '*', weight))) AS tokens"),
        expr(
            f"sort_array(collect_list(IF({in_prefix}, struct(shingle AS token, reach), NULL))) AS prefix"
        ),
    )
    return encoded_sets.filter("size(prefix) > 0")
