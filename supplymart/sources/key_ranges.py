"""Keeping an upserted table in ordered ranges of its id, so that a load rewrites only the ranges that it changes.

Ids are issued in sequence, and a load mostly holds new and recent ones. They are ordered by length and then by their
bytes, which is the order of issue both for zero-padded ids and for plain numbers. Each folder is named after the
position at which its range starts, so the folders are all there is to know about the layout. A range that has grown
is cut when it is next rewritten. Ids without any order still give even ranges, but every load then touches them all.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    col,
    concat,
    explode,
    get,
    lit,
    lpad,
    octet_length,
    pmod,
    split,
    when,
    xxhash64,
)

from supplymart.sources.stored import StoredTable
from supplymart.workspace import checkpoint

RANGE_COLUMN = "key_range"
MIN_IDS_PER_RANGE = 10_000
# A range holds this many ids for each range of the table, so their size and their number both grow with its root:
# about 400 ranges for ten million ids, and 125,000 for a million million.
RANGE_SIZE_FACTOR = 64
SAMPLES_PER_RANGE = 64

_MIN_SORT_KEY = "k"
# Ids that agree in length and in this many bytes share a position, which keeps folder names short.
_SORT_KEY_BYTES = 64


def upsert(
    table: StoredTable,
    id_column: str,
    changes: DataFrame,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Replace the ranges that ``changes`` fall in by ``combine`` of their stored rows and the changes.

    ``table`` is partitioned by ``RANGE_COLUMN``, which ``combine`` never sees. The ids are text and not null. A change
    may be applied again after a stop, so ``combine`` must give the same rows then.
    """
    table.finish_stopped_write()
    starts = sorted({_MIN_SORT_KEY, *table.partitions()})
    placed = checkpoint(_assign_key_range(changes, id_column, starts))
    table.declare(placed.schema)
    touched = dict(
        placed.groupBy(RANGE_COLUMN).agg(approx_count_distinct(id_column)).collect()
    )
    if touched:
        stored = table.read_partitions(list(touched))
        expected_ranges = math.sqrt(
            len(starts) ** 2 + sum(touched.values()) / RANGE_SIZE_FACTOR
        )
        ids_per_range = max(MIN_IDS_PER_RANGE, int(RANGE_SIZE_FACTOR * expected_ranges))
        cuts = _compute_split_points(
            stored.unionByName(placed), id_column, ids_per_range
        )
        merged = combine(stored.drop(RANGE_COLUMN), placed.drop(RANGE_COLUMN))
        table.replace_partitions(
            _assign_key_range(merged, id_column, sorted({*touched, *cuts})), touched
        )


def _build_sort_key(id_column: str) -> Column:
    length = lpad(F.hex(octet_length(id_column)), 8, "0")
    return concat(
        lit(_MIN_SORT_KEY),
        length,
        F.hex(col(id_column).cast("binary").substr(1, _SORT_KEY_BYTES)),
    )


def _assign_key_range(rows: DataFrame, id_column: str, starts: list[str]) -> DataFrame:
    """Add the last of the sorted ``starts`` that is not after the row's position, found by binary search."""
    if len(starts) == 1:
        return rows.withColumn(RANGE_COLUMN, lit(starts[0]))
    listed = split(lit(",".join(starts)), ",")
    strides = lit([1 << bit for bit in reversed(range(len(starts).bit_length()))])

    def advance(at: Column, stride: Column) -> Column:
        return when(
            get(listed, at + stride) <= col(RANGE_COLUMN), at + stride
        ).otherwise(at)

    # Behind a generator the position is computed once, and not at each step of the search.
    positioned = rows.withColumn(
        RANGE_COLUMN, explode(array(_build_sort_key(id_column)))
    )
    return positioned.withColumn(
        RANGE_COLUMN, get(listed, aggregate(strides, lit(0), advance))
    )


def _compute_split_points(
    placed: DataFrame, id_column: str, ids_per_range: int
) -> list[str]:
    """Where new ranges start: about every ``ids_per_range`` ids of an old one, leaving no tail under half of that."""
    is_sampled = (
        pmod(xxhash64(id_column), lit(max(1, ids_per_range // SAMPLES_PER_RANGE))) == 0
    )
    sample = (
        placed.filter(is_sampled)
        .select(RANGE_COLUMN, _build_sort_key(id_column).alias("position"))
        .distinct()
    )
    ranked = sample.selectExpr(
        "position",
        f"row_number() OVER (PARTITION BY {RANGE_COLUMN} ORDER BY position) AS rank",
        f"count(*) OVER (PARTITION BY {RANGE_COLUMN}) AS sampled",
    )
    cuts = ranked.filter(
        f"rank % {SAMPLES_PER_RANGE} = 0 AND 2 * (sampled - rank) >= {SAMPLES_PER_RANGE}"
    )
    return [row.position for row in cuts.collect()]
