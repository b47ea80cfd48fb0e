"""Find spanning edges that connect the components within groups of similar sets, without enumerating all pairs.

A group is keyed by its main component (``main_class``), whose sets need not be compared with each other. Those sets
and the remaining (outer) sets are partitioned into separate blocks. Each outer block is paired with every block of its
group to form a tile, so task size does not grow with group size. A tile checks the most likely candidates first and
stops comparing two components once an edge connects them.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from supplymart.llm import arrays, tasks
from supplymart.operators.shuffles import skew_safe_join

# Approximate block size limits. They affect where sets are compared, not whether they are.
SETS_PER_BLOCK = 4096
SHINGLES_PER_BLOCK = 1_000_000


def find_spanning_edges(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges (``a``, ``b``) that give the same connected components as all matching pairs within groups would.

    Edges are verified on the full sets. ``members`` must be materialised, with one row of ``set_id``, ``class_id``
    and ``size`` for each ``main_class`` group a set belongs to. ``sets`` provides their ``shingles`` and ``parity``.
    """
    tasks.prepare_session(members.sparkSession)

    def find_edges(key: tuple, tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, key[1].as_py(), key[2].as_py(), threshold)

    blocked_sets = skew_safe_join(_with_blocks(members), sets, "set_id")
    replicated = blocked_sets.selectExpr(
        "*",
        "explode(sequence(0, n_outer + IF(block < n_outer, n_inner, 0) - 1)) AS other",
    )
    tiles = replicated.selectExpr(
        "main_class",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "block",
        "class_id",
        *sets.columns,
    )
    return tiles.groupBy("main_class", "low", "high").applyInArrow(
        find_edges, "a bigint, b bigint"
    )


def _with_blocks(members: DataFrame) -> DataFrame:
    """Add ``block``: a group's first ``n_outer`` blocks hold outer sets, the next ``n_inner`` its main component."""
    block_fraction_sql = f"greatest(size / {SHINGLES_PER_BLOCK}, 1 / {SETS_PER_BLOCK})"
    block_counts = members.groupBy("main_class").agg(
        expr(
            f"ceil(sum(IF(class_id = main_class, 0, {block_fraction_sql}))) AS n_outer"
        ),
        expr(
            f"ceil(sum(IF(class_id = main_class, {block_fraction_sql}, 0))) AS n_inner"
        ),
    )
    block_sql = "IF(class_id = main_class, n_outer + pmod(xxhash64(set_id), n_inner), pmod(xxhash64(set_id), n_outer))"
    return skew_safe_join(
        members, block_counts.filter("n_outer > 0"), "main_class"
    ).withColumn("block", expr(block_sql))


def _find_tile_edges(
    tile: pa.Table, low: int, high: int, threshold: Fraction
) -> pa.Table:
    """Return spanning edges between blocks ``low`` and ``high``. There are always fewer edges than components."""
    ids, blocks, components = (
        np.array(tile[name]) for name in ("set_id", "block", "class_id")
    )
    parity = (
        pc.list_flatten(tile["parity"]).to_numpy().view(np.uint64).reshape(len(ids), -1)
    )
    encoded = arrays.Parts.of(tile["shingles"].combine_chunks())
    sets = np.split(encoded.codes, encoded.bounds[1:-1])
    sizes = np.diff(encoded.bounds)
    candidates = np.flatnonzero(blocks == high)
    in_probe_set = np.zeros(len(encoded.distinct), bool)
    edges = []
    for probe in np.flatnonzero(blocks == low):
        candidates = candidates[candidates != probe]
        pending = _rank_candidates(
            probe,
            candidates[components[candidates] != components[probe]],
            sizes,
            parity,
            threshold,
        )
        in_probe_set[sets[probe]] = True
        while len(pending):
            candidate, pending = pending[0], pending[1:]
            overlap = np.count_nonzero(in_probe_set[sets[candidate]])
            if (
                overlap * threshold.denominator
                >= (sizes[probe] + sizes[candidate] - overlap) * threshold.numerator
            ):
                edges.append((ids[probe], ids[candidate]))
                components = np.where(
                    components == components[probe], components[candidate], components
                )
                pending = pending[components[pending] != components[probe]]
        in_probe_set[sets[probe]] = False
    return pa.table(dict(zip("ab", np.array(edges, np.int64).reshape(-1, 2).T)))


def _rank_candidates(
    probe: int,
    candidates: np.ndarray,
    sizes: np.ndarray,
    parity: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return the ``candidates`` that satisfy ``shingles.passes_bitmap_filter`` with ``probe``, by descending margin."""
    hamming_distance = np.bitwise_count(parity[candidates] ^ parity[probe]).sum(
        axis=1, dtype=np.int64
    )
    min_difference = np.maximum(hamming_distance, abs(sizes[candidates] - sizes[probe]))
    total_size = sizes[candidates] + sizes[probe]
    margin = total_size * (
        threshold.denominator - threshold.numerator
    ) - min_difference * (threshold.denominator + threshold.numerator)
    return candidates[margin >= 0][np.argsort(-margin[margin >= 0])]
