"""Prefix filtering: two similar sets must share at least one of their rarest shingles (Xiao et al., 2008).

Sets are hash-partitioned into blocks. Each block looks up the global frequency of its distinct shingles, with requests
and responses shuffled as arrays. A shingle present in every set therefore costs one entry per block, and task size
does not grow with the corpus.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, size, xxhash64

from supplymart.llm import arrays, tasks

SHINGLES_PER_BLOCK = 1_000_000
MIN_BLOCKS = 64
_SHINGLE_COUNTS_SCHEMA = "shingles array<bigint>, counts array<bigint>"


def find_shared_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a row for each ``shingle`` in a set's prefix that also occurs in another set.

    ``sets`` must be materialised and have ``set_id`` and ``shingles`` columns. ``reach`` is the size of the largest
    set that could match if this were the rarest shingle the two shared.
    """
    tasks.prepare_session(sets.sparkSession)
    n_blocks = max(
        MIN_BLOCKS,
        math.ceil(
            (sets.agg(F.sum(size("shingles"))).first()[0] or 0) / SHINGLES_PER_BLOCK
        ),
    )

    def count_block_shingles(key: tuple, block: pa.Table) -> pa.Table:
        distinct, counts = np.unique(
            _flatten_column(block, "shingles"), return_counts=True
        )
        order = np.argsort(distinct % n_blocks)
        shards, sizes = np.unique(distinct % n_blocks, return_counts=True)
        count_columns = _build_count_columns(distinct[order], counts[order], sizes)
        return pa.table(
            {
                "shard": shards,
                "block": np.full(len(shards), key[0].as_py()),
                **count_columns,
            }
        )

    def merge_counts(shard: pa.Table) -> pa.Table:
        shingles = _flatten_column(shard, "shingles")
        inverse = np.unique(shingles, return_inverse=True)[1]
        counts = np.bincount(inverse, _flatten_column(shard, "counts")).astype(
            np.int64
        )[inverse]
        sizes = arrays.totals(counts > 1, _shingle_bounds(shard))
        return pa.table(
            {
                "block": shard["block"],
                **_build_count_columns(shingles[counts > 1], counts[counts > 1], sizes),
            }
        )

    def extract_prefixes(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        shingles = _flatten_column(block, "shingles")
        bounds = _shingle_bounds(block)
        frequency_idx = pc.index_in(
            shingles, pa.array(_flatten_column(frequencies, "shingles"))
        )
        is_shared = frequency_idx.is_valid().to_numpy(zero_copy_only=False)
        shared = shingles[is_shared]
        set_idx = arrays.bounds_to_parent_indices(bounds)[is_shared]
        rarest_first = np.lexsort(
            (
                shared,
                _flatten_column(frequencies, "counts")[frequency_idx.drop_null()],
                set_idx,
            )
        )
        # Shingles unique to a set sort first, so every shingle after a shared one is also shared.
        n_remaining = np.searchsorted(set_idx, set_idx, "right") - np.arange(
            len(set_idx)
        )
        sizes = np.diff(bounds)[set_idx]
        max_match_size = (
            n_remaining
            * (threshold.numerator + threshold.denominator)
            // threshold.numerator
            - sizes
        )
        ordered = pa.table(
            {
                "set_id": block["set_id"].take(set_idx),
                "shingle": shared[rarest_first],
                "reach": max_match_size,
            }
        )
        return ordered.filter(
            n_remaining * threshold.denominator >= sizes * threshold.numerator
        )

    blocks = sets.select(
        "set_id", "shingles", pmod(xxhash64("set_id"), lit(n_blocks)).alias("block")
    )
    partial_counts = blocks.groupBy("block").applyInArrow(
        count_block_shingles, f"shard bigint, block bigint, {_SHINGLE_COUNTS_SCHEMA}"
    )
    global_counts = partial_counts.groupBy("shard").applyInArrow(
        merge_counts, f"block bigint, {_SHINGLE_COUNTS_SCHEMA}"
    )
    cogrouped = blocks.groupBy("block").cogroup(global_counts.groupBy("block"))
    return cogrouped.applyInArrow(
        extract_prefixes, "set_id bigint, shingle bigint, reach bigint"
    )


def _flatten_column(table: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(table[column]).to_numpy()


def _shingle_bounds(table: pa.Table) -> np.ndarray:
    return arrays.sizes_to_bounds(pc.list_value_length(table["shingles"]).to_numpy())


def _build_count_columns(
    shingles: np.ndarray, counts: np.ndarray, sizes: np.ndarray
) -> dict[str, pa.Array]:
    bounds = arrays.sizes_to_bounds(sizes)
    return {
        "shingles": pa.ListArray.from_arrays(bounds, shingles),
        "counts": pa.ListArray.from_arrays(bounds, counts),
    }
