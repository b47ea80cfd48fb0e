"""Distributed ranks, running totals and medians that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from supplymart.workspace import checkpoint

Ordering = Sequence[Column | str]


def rank_small_table(df: DataFrame, order_by: Ordering) -> DataFrame:
    """Add ``rank`` to a small table that does not grow with the fact data, such as regions or reason codes."""
    return df.withColumn("rank", row_number().over(Window.orderBy(*order_by)))


def rank_top_n(df: DataFrame, order_by: Ordering, n: int) -> DataFrame:
    """Return the top ``n`` rows with ``rank`` as the first column. Each task emits only its local top ``n``."""
    return rank_small_table(df.orderBy(*order_by).limit(n), order_by).select(
        "rank", *df.columns
    )


def rank_all(
    df: DataFrame, order_by: Ordering, within: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """Assign consecutive row numbers from 1 in each ``within`` group. Scales to groups of any size."""
    ranked = _with_cumulative_sum(df.withColumn("_weight", lit(1)), order_by, within)
    return ranked.select(*df.columns, col("_running").alias(name))


def running_total(
    df: DataFrame, weight_col: str, order_by: Ordering, within: Sequence[str], name: str
) -> DataFrame:
    """Add the inclusive cumulative sum of ``weight_col`` in each ``within`` group. Scales to groups of any size."""
    cumulative = _with_cumulative_sum(
        df.withColumn("_weight", col(weight_col)), order_by, within
    )
    return cumulative.select(*df.columns, col("_running").alias(name))


def exact_median(
    df: DataFrame, value_col: str, within: Sequence[str], frequency: str | None = None
) -> DataFrame:
    """Compute the exact ``median`` and ``value_count`` of the non-null values in each group.

    ``frequency`` names an optional column of frequency weights. Unlike Spark's built-in ``median``, this does not
    hold all of a group's distinct values in one task's memory.
    """
    weight = F.sum(frequency) if frequency else count("*")
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*within, value_col)
        .agg(weight.alias("_weight"))
    )
    # Each value occupies sorted positions _running - _weight + 1 to _running; keep the values at the midpoint.
    middle_values = _with_cumulative_sum(value_counts, [value_col], within).filter(
        "_total BETWEEN 2 * (_running - _weight) AND 2 * _running"
    )
    return middle_values.groupBy(*within).agg(
        expr(f"(min(`{value_col}`) + max(`{value_col}`)) / 2 AS median"),
        F.max("_total").alias("value_count"),
    )


def _with_cumulative_sum(
    df: DataFrame, order_by: Ordering, within: Sequence[str]
) -> DataFrame:
    """Add each group's cumulative sum of ``_weight`` as ``_running`` and its total as ``_total``.

    Rows are range-partitioned, so a large group spans many tasks. A row's cumulative sum is its
    partition-local sum plus the group's totals from preceding partitions. Range boundaries are sampled
    and differ between runs, so the partitioned data is checkpointed before it is used twice.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*within, *order_by).withColumns(
            {"_group": struct(lit(0), *within), "_slice": spark_partition_id()}
        )
    )
    partition_totals = partitioned.groupBy("_group", "_slice").agg(
        F.sum("_weight").alias("_size")
    )
    offsets = partition_totals.selectExpr(
        "_group",
        "_slice",
        "sum(_size) OVER (PARTITION BY _group ORDER BY _slice) - _size AS _offset",
        "sum(_size) OVER (PARTITION BY _group) AS _total",
    )
    local_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = partitioned.withColumn("_running", F.sum("_weight").over(local_window))
    return local_sums.join(offsets, ["_group", "_slice"]).withColumn(
        "_running", expr("_offset + _running")
    )
