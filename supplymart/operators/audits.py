"""Data-quality checks. Each returns its results as a DataFrame without modifying the input."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    date_add,
    expr,
    inline,
    lit,
    trunc,
    when,
)

from supplymart.functions.numbers import (
    MONEY_SUM_TYPE,
    sum_money_or_zero,
    sums,
    sum_or_zero,
)
from supplymart.functions.times import minutes_between
from supplymart.operators.cleaning import distinct_deliveries, has_test_code
from supplymart.operators.levels import union_all
from supplymart.operators.orders import is_not_cancelled
from supplymart.operators.ranking import rank_all
from supplymart.operators.shuffles import skew_safe_join
from supplymart.periods import Period

# Failing rows per thousand that a core check allows; 1000 marks an informational check.
MAX_FAILURES_PER_THOUSAND = {
    "test_outlets": 1000,
    "negative_returns": 1000,
    "missing_eaches": 1,
    "price_window_missing": 10,
}
ORDER_TOTAL_TOLERANCE_INR = 1
DELAY_TOLERANCE_MINUTES = 1
# Types whose distinct values are counted with bitmaps, each with a SQL template for its integer conversion.
_INTEGER_SQL_BY_TYPE = dict.fromkeys(
    ("boolean", "tinyint", "smallint", "int", "bigint"), "{}"
) | {"date": "unix_date({})"}


class RowCheck(NamedTuple):
    """A row-level check on a cleaned table: counts rows matching ``faulty`` among those matching ``applies``."""

    table: str
    faulty: str
    applies: str = "true"


# These checks are row-level, so their metrics can be collected while the table is written.
ROW_CHECKS = {
    "test_outlets": RowCheck("dim_outlets", "is_test"),
    "unknown_uom": RowCheck(
        "fact_order_lines_clean", "qty_uom IS NULL OR qty_uom NOT IN ('CASE', 'EACH')"
    ),
    "missing_eaches": RowCheck("fact_order_lines_clean", "ordered_eaches IS NULL"),
    "order_time_unparsed": RowCheck("fact_orders_clean", "created_at_parsed IS NULL"),
    "arrival_unparsed": RowCheck(
        "fact_deliveries_clean",
        "actual_arrival_parsed IS NULL",
        applies="actual_arrival IS NOT NULL",
    ),
    "negative_returns": RowCheck("fact_returns_clean", "return_qty < 0"),
    "price_window_missing": RowCheck(
        "fact_order_lines_priced", "price_history_id IS NULL"
    ),
}


def build_check_metrics(table: str) -> dict[str, str]:
    """Build SQL counts for a table's ``ROW_CHECKS``: ``<check>`` for failing rows, ``<check>_total`` for rows checked."""
    metrics = {}
    for name, check in ROW_CHECKS.items():
        if check.table == table:
            metrics[name] = f"count_if(({check.applies}) AND ({check.faulty}))"
            metrics[f"{name}_total"] = f"count_if({check.applies})"
    return metrics


def run_core_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run the nine checks on the cleaned core tables, reporting ``affected``, ``total`` and ``passed`` for each."""
    # All lines for a product and day join to the same price windows, so each window repeats the same lines.
    # This counts join fan-out without a distinct count over line ids, and unmatched lines in the same pass.
    product_day_counts = (
        tables["fact_order_lines_priced"]
        .groupBy("product_id", "order_date", "price_history_id")
        .count()
        .groupBy("product_id", "order_date")
        .agg(
            expr("sum(count) AS n"),
            expr("max(count) AS lines"),
            expr("count(price_history_id) AS windows"),
        )
    )
    price_window_checks = {
        "price_window_missing": "sum(IF(windows = 0, n, 0))",
        "price_window_surplus": "sum(n - lines)",
    }
    check_counts = [
        _aggregate_check_counts(
            product_day_counts,
            {
                name: (affected, "sum(n)")
                for name, affected in price_window_checks.items()
            },
        )
    ]
    for table in tables.keys() - {"fact_order_lines_priced"}:
        check_counts.append(
            _aggregate_check_counts(
                tables[table], _pair_metrics_with_totals(build_check_metrics(table))
            )
        )
    return _with_check_results(
        union_all([*check_counts, _count_duplicate_outlet_codes(tables["dim_outlets"])])
    )


def run_checks_from_metrics(
    spark: SparkSession, metrics: Mapping[str, int], outlets: DataFrame
) -> DataFrame:
    """Run the core checks on precomputed counts, keyed as in ``build_check_metrics``. Reads only the outlet dimension."""
    return _with_check_results(
        _aggregate_check_counts(
            spark.range(1, numPartitions=1), _pair_metrics_with_totals(metrics)
        ).union(_count_duplicate_outlet_codes(outlets))
    )


def summarize_line_exclusions(
    lines: DataFrame, orders: DataFrame, raw_outlets: DataFrame
) -> DataFrame:
    """Total lines, value and eaches by order month and ``outcome``: the first matching exclusion rule, or ``reported``."""
    measures = ("line_value_inr", "ordered_eaches", "delivered_eaches")
    no_eaches = expr("coalesce(ordered_eaches, delivered_eaches) IS NULL AS no_eaches")
    order_totals = lines.groupBy("order_id", no_eaches).agg(
        count("*").alias("line_count"), *sums(*measures)
    )
    order_outcome = (
        when(col("order_status").isNull(), "no_status")
        .when(~is_not_cancelled(), "cancelled")
        .when(col("is_known").isNull(), "no_outlet")
        .when(~col("is_deleted").eqNullSafe(0), "deleted_outlet")
        .when(col("outlet_code").isNull(), "no_outlet_code")
        .when(has_test_code(), "test_outlet")
        .otherwise("reported")
    )
    classified_orders = orders.join(
        raw_outlets.withColumn("is_known", lit(True)), "outlet_id", "left"
    ).select(
        "order_id",
        trunc("order_date", "month").alias("month"),
        order_outcome.alias("verdict"),
    )
    line_outcome = expr(
        "IF(verdict = 'reported' AND no_eaches, 'no_eaches', coalesce(verdict, 'no_order')) AS outcome"
    )
    return (
        order_totals.join(classified_orders, "order_id", "left")
        .groupBy("month", line_outcome)
        .agg(
            *sums("line_count"),
            sum_money_or_zero("line_value_inr").alias("line_value_inr"),
            *(sum_or_zero(name).alias(name) for name in measures[1:]),
        )
    )


def find_order_total_mismatches(
    orders: DataFrame, lines: DataFrame, tolerance_inr: int = ORDER_TOTAL_TOLERANCE_INR
) -> DataFrame:
    """Return orders whose header value differs from the sum of their lines by at least ``tolerance_inr``."""
    line_totals = lines.groupBy("order_id").agg(
        count("*").alias("lines"), F.sum("line_value_inr").alias("value")
    )
    return (
        orders.join(line_totals, "order_id", "left")
        .selectExpr(
            "order_id",
            "source_system",
            "order_value_gross_inr",
            "coalesce(lines, 0) AS line_count",
            f"CAST(coalesce(value, 0) AS {MONEY_SUM_TYPE}) AS lines_value_inr",
            f"CAST(order_value_gross_inr - coalesce(value, 0) AS {MONEY_SUM_TYPE}) AS difference_inr",
        )
        .filter(F.abs("difference_inr") >= tolerance_inr)
    )


def daily_order_volume(orders: DataFrame, period: Period) -> DataFrame:
    """Count orders for every day of ``period``. ``is_low`` means below half that weekday's mean, so quiet Sundays pass."""
    date_spine = orders.sparkSession.range(period.days, numPartitions=1).select(
        date_add(lit(period.first), col("id").cast("int")).alias("order_date"),
        lit(0).alias("placed"),
    )
    period_orders = orders.filter(period.covers("order_date")).selectExpr(
        "order_date", "1 AS placed"
    )
    return (
        period_orders.unionByName(date_spine)
        .groupBy("order_date", expr("weekday(order_date) + 1 AS weekday"))
        .agg(F.sum("placed").alias("order_count"))
        .selectExpr("*", "avg(order_count) OVER (PARTITION BY weekday) AS weekday_mean")
        .selectExpr("*", "2 * order_count < weekday_mean AS is_low")
    )


def check_delay_consistency(
    deliveries: DataFrame, tolerance_minutes: int = DELAY_TOLERANCE_MINUTES
) -> DataFrame:
    """Compare the stored delay with the delay computed from the parsed arrival times, per vendor."""
    computed_delay = minutes_between("planned_arrival_parsed", "actual_arrival_parsed")
    error = F.abs(computed_delay - col("delay_minutes")).alias("error")
    errors = distinct_deliveries(deliveries, "telematics_vendor", error)
    return errors.groupBy("telematics_vendor").agg(
        count("*").alias("deliveries"),
        count("error").alias("comparable"),
        count_if(col("error") > tolerance_minutes).alias("disagreeing"),
        F.max("error").alias("max_error_minutes"),
        avg("error").alias("mean_error_minutes"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts for every column.

    Columns of the same type are unpivoted and aggregated together, so each is read once. Integers and dates each set a bit
    in a 64-bit bitmap, and only the bitmaps are shuffled: one per 64 consecutive ids, and at most one per value.
    """
    columns = [
        [table_name, column]
        for table_name, df in tables.items()
        for column in df.columns
    ]
    unpivoted_by_type = defaultdict(list)
    for table_name, df in tables.items():
        stack_args_by_type = defaultdict(list)
        for column, dtype in df.dtypes:
            dtype, value_template = (
                ("bits", f"bigint({_INTEGER_SQL_BY_TYPE[dtype]})")
                if dtype in _INTEGER_SQL_BY_TYPE
                else (dtype, "{}")
            )
            stack_args_by_type[dtype].append(
                f"{columns.index([table_name, column])}, {value_template.format(f'`{column}`')}"
            )
        for dtype, stack_args in stack_args_by_type.items():
            unpivoted_by_type[dtype].append(
                df.selectExpr(
                    f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_no, value)"
                )
            )

    partial_counts = (
        (_count_distinct_by_bitmap if dtype == "bits" else _count_distinct_by_value)(
            union_all(dfs)
        )
        for dtype, dfs in unpivoted_by_type.items()
    )
    counts = (
        union_all(partial_counts)
        .groupBy("column_no")
        .agg(*sums("row_count", "null_count", "distinct_count"))
    )
    column_metadata = [
        {"column_no": i, "table_name": table_name, "column_name": column}
        for i, (table_name, column) in enumerate(columns)
    ]
    column_lookup = counts.sparkSession.createDataFrame(
        pa.Table.from_pylist(column_metadata)
    )
    return column_lookup.join(counts, "column_no", "left").selectExpr(
        "table_name",
        "column_name",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("row_count", "null_count", "distinct_count")
        ),
        "(distinct_count = row_count) IS TRUE AS is_key",
    )


def profile_value_counts(
    tables: Mapping[str, DataFrame], columns_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each distinct value of the given string columns with its count, share of rows and sort ``position``."""
    unpivoted = (
        tables[table_name].unpivot(
            [],
            [col(column).alias(f"{table_name}.{column}") for column in columns],
            "field",
            "value",
        )
        for table_name, columns in columns_by_table.items()
    )
    counts = (
        union_all(unpivoted)
        .groupBy("field", "value")
        .agg(count("*").alias("row_count"))
    )
    ranked = rank_all(
        counts, [asc_nulls_last("value")], within=["field"], name="position"
    )
    totals = ranked.groupBy("field").agg(F.sum("row_count").alias("table_rows"))
    return skew_safe_join(
        ranked.filter("value IS NOT NULL"), totals, "field"
    ).selectExpr(
        "field",
        "value",
        "row_count",
        "row_count / table_rows AS share",
        "int(position) AS position",
    )


def orphan_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Count null and orphaned values for each foreign key, given as (table, key column, parent table)."""

    def check_foreign_key(table: str, key: str, parent_table: str) -> DataFrame:
        parent_keys = tables[parent_table].selectExpr(key, "true AS found")
        is_orphan = f"`{key}` IS NOT NULL AND found IS NULL"
        return (
            tables[table]
            .groupBy(key)
            .count()
            .join(parent_keys, key, "left")
            .select(
                lit(f"{table}.{key}").alias("link"),
                expr("coalesce(sum(count), 0) AS row_count"),
                expr(
                    f"coalesce(sum(count) FILTER (WHERE `{key}` IS NULL), 0) AS null_rows"
                ),
                expr(
                    f"coalesce(sum(count) FILTER (WHERE {is_orphan}), 0) AS orphan_rows"
                ),
                expr(f"count_if({is_orphan}) AS orphan_keys"),
            )
        )

    return union_all(
        check_foreign_key(*foreign_key) for foreign_key in foreign_keys
    ).selectExpr("*", "null_rows = 0 AND orphan_rows = 0 AS passed")


def _count_distinct_by_value(cells: DataFrame) -> DataFrame:
    return _aggregate_column_counts(cells, "value", "least(count(value), 1)")


def _count_distinct_by_bitmap(cells: DataFrame) -> DataFrame:
    return _aggregate_column_counts(
        cells,
        "shiftright(value, 6)",
        "bit_count(bit_or(shiftleft(1L, int(value & 63))))",
    )


def _aggregate_column_counts(
    cells: DataFrame, key_expr: str, distinct_count_expr: str
) -> DataFrame:
    count_exprs = (
        "count(*) AS row_count",
        "count_if(value IS NULL) AS null_count",
        f"{distinct_count_expr} AS distinct_count",
    )
    return (
        cells.groupBy("column_no", expr(f"{key_expr} AS key"))
        .agg(*map(expr, count_exprs))
        .drop("key")
    )


def _pair_metrics_with_totals(metrics: Mapping[str, object]) -> dict[str, tuple]:
    return {
        name: (affected, metrics[f"{name}_total"])
        for name, affected in metrics.items()
        if f"{name}_total" in metrics
    }


def _count_duplicate_outlet_codes(outlets: DataFrame) -> DataFrame:
    return _aggregate_check_counts(
        outlets.groupBy("outlet_code").count(),
        {"duplicate_outlet_codes": ("sum(count - 1)", "sum(count)")},
    )


def _aggregate_check_counts(df: DataFrame, checks: Mapping[str, tuple]) -> DataFrame:
    """Evaluate each check's (affected, total) counts in a single pass over ``df``, returning one row per check."""
    structs_sql = ", ".join(
        f"""struct('{name}' AS check_name, coalesce({affected}, 0L) AS affected, coalesce({total}, 0L) AS total,
                   {MAX_FAILURES_PER_THOUSAND.get(name, 0)} AS tolerated)"""
        for name, (affected, total) in checks.items()
    )
    return df.selectExpr(f"array({structs_sql}) AS checks").select(inline("checks"))


def _with_check_results(counts: DataFrame) -> DataFrame:
    return counts.selectExpr(
        "check_name",
        "affected",
        "total",
        "coalesce(try_divide(100 * affected, total), 0) AS affected_pct",
        "1000 * affected <= tolerated * total AS passed",
    )
