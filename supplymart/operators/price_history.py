"""Price history operators. Price window bounds are inclusive, and a null end date means the window is still open."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    struct,
    trunc,
    when,
)

from supplymart.functions.numbers import sum_money_or_zero, sums, sum_or_zero
from supplymart.operators.levels import union_all
from supplymart.operators.orders import reportable_orders
from supplymart.operators.shuffles import skew_safe_join
from supplymart.periods import ONE_DAY

PRICE_COLUMNS = ("mrp_inr", "list_price_inr")


def price_as_of_order(
    lines: DataFrame, orders: DataFrame, history: DataFrame
) -> DataFrame:
    """Join each line of a known order to the prices in effect on its order date.

    Data quality issues in the history are deliberately left visible: overlapping windows duplicate a line and a
    gap leaves its prices null.
    """
    return price_dated_lines(
        lines.join(orders.select("order_id", "order_date"), "order_id"), orders, history
    )


def price_dated_lines(
    dated_lines: DataFrame, orders: DataFrame, history: DataFrame
) -> DataFrame:
    """Like ``price_as_of_order``, for lines that already have ``order_date``. ``orders`` only sets the date range."""
    return _join_price_windows(dated_lines, history, orders, "left").selectExpr(
        "order_line_id",
        "order_id",
        "product_id",
        "order_date",
        "price_history_id",
        "mrp_inr AS mrp_as_of_order",
        "list_price_inr AS list_price_as_of_order",
        "effective_from",
        "effective_to",
    )


def get_mrp_as_of_date(product_dates: DataFrame, history: DataFrame) -> DataFrame:
    """Look up ``mrp_inr`` for each distinct row of the two-column (product, date) input that a window covers.

    Overlapping windows are resolved by latest start date, then highest id.
    """
    lookup_keys = product_dates.toDF("product_id", "order_date").distinct()
    latest_mrp = expr("max_by(mrp_inr, (effective_from, price_history_id)) AS mrp_inr")
    matched_windows = _join_price_windows(lookup_keys, history, lookup_keys, "inner")
    return matched_windows.groupBy("product_id", col("order_date").alias("day")).agg(
        latest_mrp
    )


def revenue_at_historical_and_current_prices(
    lines: DataFrame,
    orders: DataFrame,
    outlets: DataFrame,
    products: DataFrame,
    history: DataFrame,
) -> DataFrame:
    """Value delivered eaches per month and category at both the order-date and the current list price.

    Overlapping windows are resolved by latest start date to avoid double-counting lines.
    """
    reportable = reportable_orders(orders.filter("order_date IS NOT NULL"), outlets)
    daily_totals = _aggregate_lines_by_product_day(
        lines, reportable, ["delivered_eaches"]
    )
    newest_first = Window.partitionBy("product_id", "order_date").orderBy(
        desc("effective_from"), desc("price_history_id")
    )
    return (
        _join_price_windows(daily_totals, history, orders, "left")
        .withColumn("recency", row_number().over(newest_first))
        .filter("recency = 1")
        .join(
            products.selectExpr(
                "product_id", "category", "list_price_inr AS list_price_today"
            ),
            "product_id",
        )
        .groupBy(trunc("order_date", "month").alias("month"), "category")
        .agg(
            *sums("line_count"),
            expr("sum(IF(price_history_id IS NULL, line_count, 0)) AS unpriced_lines"),
            sum_money_or_zero(expr("delivered_eaches * list_price_inr")).alias(
                "value_as_of_inr"
            ),
            sum_money_or_zero(expr("delivered_eaches * list_price_today")).alias(
                "value_today_inr"
            ),
        )
    )


def audit_price_windows(
    history: DataFrame, lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Report invalid windows, overlaps and gaps in the price history, with the number of affected lines."""
    is_valid = expr(
        "(product_id IS NOT NULL AND effective_from <= coalesce(effective_to, effective_from)) IS TRUE"
    )
    preceding_rows = (
        Window.partitionBy("product_id")
        .orderBy("effective_from", "price_history_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # The struct makes an open-ended window sort after every end date, and least() ignores its null date.
    max_prior_end = F.max(
        expr("struct(effective_to IS NULL AS forever, effective_to AS day)")
    ).over(preceding_rows)
    faults = (
        history.filter(is_valid)
        .withColumn("reach", max_prior_end)
        .withColumn("overlaps", expr("reach.forever OR effective_from <= reach.day"))
        .filter("overlaps OR effective_from > date_add(reach.day, 1)")
        .selectExpr(
            "price_history_id",
            "product_id",
            "IF(overlaps, 'overlap', 'gap') AS fault",
            "IF(overlaps, effective_from, date_add(reach.day, 1)) AS effective_from",
            "IF(overlaps, least(reach.day, effective_to), date_sub(effective_from, 1)) AS effective_to",
        )
    )
    affected = _join_price_windows(
        _aggregate_lines_by_product_day(lines, orders), faults, orders, "inner"
    ).select(*faults.columns, "line_count")
    invalid = history.filter(~is_valid).selectExpr(
        "price_history_id", "product_id", "'invalid' AS fault"
    )
    return (
        union_all([faults, invalid, affected])
        .groupBy(*faults.columns)
        .agg(sum_or_zero("line_count").alias("affected_lines"))
        .withColumnsRenamed(
            {"effective_from": "fault_from", "effective_to": "fault_to"}
        )
    )


def to_scd2_history(history: DataFrame) -> DataFrame:
    """Convert source price windows to the SCD Type 2 schema that ``merge_catalogue`` takes and returns."""
    return history.selectExpr(
        "product_id",
        "price_history_id AS source_window_id",
        *PRICE_COLUMNS,
        "effective_from",
        "effective_to",
        "'kept' AS action",
    )


def merge_catalogue(
    history: DataFrame, products: DataFrame, effective_date: date
) -> DataFrame:
    """Apply an SCD Type 2 merge: close each repriced product's open windows and insert one at its catalogue prices.

    A product is repriced if both prices are non-null and no open window matches them, so the merge
    is idempotent.
    """
    open_windows = history.filter("effective_to IS NULL")
    priced = products.select("product_id", *PRICE_COLUMNS).dropna()
    repriced = priced.join(open_windows, ["product_id", *PRICE_COLUMNS], "left_anti")
    new_windows = repriced.withColumns(
        {"effective_from": lit(effective_date), "action": lit("added")}
    )

    should_close = expr("is_repriced AND effective_to IS NULL")
    existing = skew_safe_join(
        history,
        repriced.selectExpr("product_id", "true AS is_repriced"),
        "product_id",
        "left",
    )
    updated = existing.withColumns(
        {
            "effective_to": when(should_close, lit(effective_date - ONE_DAY)).otherwise(
                col("effective_to")
            ),
            "action": when(should_close, "closed").otherwise(col("action")),
        }
    )
    return union_all([updated.select(history.columns), new_windows])


def _aggregate_lines_by_product_day(
    lines: DataFrame, orders: DataFrame, measures: Sequence[str] = ()
) -> DataFrame:
    """Aggregate lines by product and order date, the only keys a price lookup needs."""
    dated_lines = lines.join(orders.select("order_id", "order_date"), "order_id")
    return dated_lines.groupBy("product_id", "order_date").agg(
        count("*").alias("line_count"), *sums(*measures)
    )


def _join_price_windows(
    df: DataFrame, windows: DataFrame, orders: DataFrame, how: str
) -> DataFrame:
    """Range-join rows to the price windows that cover their ``product_id`` and ``order_date``.

    Each window is exploded into one row per month, clipped to the date range of the orders, and joined on product
    and month. Each row is then compared with a few windows instead of its product's full history, and
    high-volume products are spread over many join keys to reduce skew.
    """
    date_range = orders.agg(
        struct(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    ).scalar()
    start = greatest("effective_from", date_range["first"])
    end = least("effective_to", date_range["last"])
    months = when(
        start <= end, sequence(trunc(start, "month"), end, expr("INTERVAL 1 MONTH"))
    )
    monthly_windows = (
        windows.filter("effective_from IS NOT NULL")
        .withColumnRenamed("product_id", "window_product_id")
        .withColumn("window_month", months)
        .withColumn("window_month", explode_outer("window_month"))
    )
    join_condition = expr(
        """product_id = window_product_id AND trunc(order_date, 'month') = window_month
           AND effective_from <= order_date AND (effective_to IS NULL OR order_date <= effective_to)"""
    )
    return df.join(monthly_windows, join_condition, how).drop(
        "window_product_id", "window_month"
    )
