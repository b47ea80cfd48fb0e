"""Fill rate: the share of ordered quantity that was delivered.

The primary rate is in eaches because customers count single units; the case rate is what the warehouses
commit to. Rates are always ratios of sums and are not capped, so over-delivery remains visible.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, trunc, when

from supplymart.functions.numbers import ratio, rounded_ratio, sums
from supplymart.functions.times import week_start, with_month
from supplymart.operators.levels import totals_by_level
from supplymart.operators.orders import (
    eaches_and_cases_by_order,
    eaches_by_order,
    first_delivery_by_order,
    filter_live_outlets,
    reportable_orders,
    exclude_cancelled_orders,
)
from supplymart.operators.ranking import rank_all, rank_top_n
from supplymart.periods import Period

EACHES_COLUMNS = ("ordered_eaches", "delivered_eaches")
CASES_COLUMNS = ("ordered_cases", "delivered_cases")

# Reports identify an outlet by these columns. Duplicate outlet records share them and are aggregated together.
OUTLET_DISPLAY_COLUMNS = ("outlet_code", "outlet_name", "city")


def eaches_rate() -> Column:
    return ratio("delivered_eaches", "ordered_eaches").alias("fill_rate_eaches")


def cases_rate() -> Column:
    return ratio("delivered_cases", "ordered_cases").alias("fill_rate_cases")


def by_outlet(lines: DataFrame, orders: DataFrame, outlets: DataFrame) -> DataFrame:
    """Return ordered eaches, delivered eaches and fill rate for each live outlet with order lines."""
    return _outlet_totals(lines, orders, outlets).select(
        "outlet_id",
        *OUTLET_DISPLAY_COLUMNS,
        "region_id",
        col("ordered_eaches").alias("total_ordered_eaches"),
        col("delivered_eaches").alias("total_delivered_eaches"),
        eaches_rate(),
    )


def by_outlet_and_month(
    lines: DataFrame, orders: DataFrame, outlets: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return eaches, fill rate and any ``extra_aggs`` over the orders, per live outlet and order month."""
    dated_orders = exclude_cancelled_orders(
        orders.filter("order_date IS NOT NULL")
    ).join(eaches_by_order(lines), "order_id")
    totals = (
        with_month(dated_orders, "order_date")
        .groupBy("outlet_id", "month")
        .agg(*sums(*EACHES_COLUMNS), *extra_aggs)
    )
    rates = totals.select(
        "outlet_id", "month", *EACHES_COLUMNS, eaches_rate(), *totals.columns[4:]
    )
    return rates.join(filter_live_outlets(outlets), "outlet_id", "left_semi")


def by_day_and_region(
    order_totals: DataFrame, orders: DataFrame, outlets: DataFrame
) -> DataFrame:
    """Sum line counts and eaches per order date and region, given the output of ``eaches_by_order``."""
    eligible_orders = reportable_orders(
        orders.filter("order_date IS NOT NULL"), outlets
    )
    return (
        order_totals.join(eligible_orders, "order_id")
        .groupBy("order_date", "region_id")
        .agg(*sums("line_count", *EACHES_COLUMNS))
    )


def worst_outlets(
    lines: DataFrame, orders: DataFrame, outlets: DataFrame, n: int
) -> DataFrame:
    """Return the ``n`` outlets with the lowest unit fill rates, as percentages rounded to one decimal."""
    rates = _aggregate_fill_rate(
        _outlet_totals(lines, orders, outlets), OUTLET_DISPLAY_COLUMNS
    )
    return rank_top_n(rates, ["fill_rate_eaches", *OUTLET_DISPLAY_COLUMNS], n).select(
        "rank",
        *OUTLET_DISPLAY_COLUMNS,
        col("ordered_eaches").alias("total_ordered_eaches"),
        rounded_ratio(col("delivered_eaches") * 100, "ordered_eaches", 1)
        .cast("double")
        .alias("fill_rate_pct"),
    )


def rank_outlets_by_period(
    lines: DataFrame,
    orders: DataFrame,
    outlets: DataFrame,
    periods: Mapping[str, Period | None],
) -> DataFrame:
    """Rank outlets by ascending fill rate within each named period. A period of None covers all history."""
    labels = [
        when(period.covers("order_date"), name) if period else lit(name)
        for name, period in periods.items()
    ]
    period_orders = orders.withColumn("period", explode(array(*labels))).filter(
        "period IS NOT NULL"
    )
    outlet_key = [*OUTLET_DISPLAY_COLUMNS, "region_id"]
    rates = _aggregate_fill_rate(
        _outlet_totals(lines, period_orders, outlets, ["period"]),
        ["period", *outlet_key],
    )
    return rank_all(rates, ["fill_rate_eaches", *outlet_key], within=["period"]).select(
        "period",
        "rank",
        *outlet_key,
        col("ordered_eaches").alias("total_ordered_eaches"),
        "fill_rate_eaches",
    )


def worst_outlets_in_cases(
    lines: DataFrame, orders: DataFrame, outlets: DataFrame, n: int
) -> DataFrame:
    """Return the ``n`` non-closed outlets with the lowest case fill rates, along with their unit fill rates."""
    open_outlets = filter_live_outlets(outlets).filter(
        "status IS DISTINCT FROM 'CLOSED'"
    )
    order_totals = exclude_cancelled_orders(orders).join(
        eaches_and_cases_by_order(lines), "order_id"
    )
    rates = (
        order_totals.groupBy("outlet_id")
        .agg(*sums(*EACHES_COLUMNS, *CASES_COLUMNS))
        .join(open_outlets, "outlet_id")
        .select(
            "outlet_id", "outlet_code", "ordered_cases", cases_rate(), eaches_rate()
        )
        .filter("fill_rate_cases IS NOT NULL")
    )
    # Round before ranking: floating-point sums of fractional cases depend on summation order.
    return rank_top_n(rates, [F.round("fill_rate_cases", 9), "outlet_id"], n)


def by_level(
    lines: DataFrame, orders: DataFrame, outlets: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Compute unit and case fill rates for the network and each region, warehouse, route and outlet.

    Each order is attributed to the warehouse and route of its first delivery, so every level has the same total.
    """
    order_totals = (
        reportable_orders(orders, outlets)
        .join(eaches_and_cases_by_order(lines), "order_id")
        .join(first_delivery_by_order(deliveries), "order_id", "left")
    )
    levels = {"network": None} | {
        name: f"{name}_id" for name in ("region", "warehouse", "route", "outlet")
    }
    totals = totals_by_level(order_totals, levels, [*EACHES_COLUMNS, *CASES_COLUMNS])
    return totals.select(
        "level", "member_id", *EACHES_COLUMNS, eaches_rate(), cases_rate()
    )


def shortfall_by_stage(
    lines: DataFrame, orders: DataFrame, outlets: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Split each warehouse's monthly shortfall into unallocated stock and stock lost after allocation.

    The former is a purchasing issue and the latter a transport issue. Only shipped orders are included, attributed
    to the warehouse of their first delivery. Lines with a null ordered, allocated or delivered quantity are excluded.
    """
    shortfall_sql = "greatest(ordered_eaches - delivered_eaches, 0)"
    order_totals = (
        lines.dropna(subset=[*EACHES_COLUMNS, "allocated_eaches"])
        .groupBy("order_id")
        .agg(
            *sums("ordered_eaches"),
            expr(f"sum({shortfall_sql}) AS short_eaches"),
            expr(
                f"sum(least({shortfall_sql}, greatest(ordered_eaches - allocated_eaches, 0))) AS unallocated_eaches"
            ),
        )
    )
    return (
        reportable_orders(orders.filter("order_date IS NOT NULL"), outlets)
        .join(order_totals, "order_id")
        .join(first_delivery_by_order(deliveries), "order_id")
        .groupBy("warehouse_id", trunc("order_date", "month").alias("month"))
        .agg(*sums("ordered_eaches", "short_eaches", "unallocated_eaches"))
        .withColumn(
            "lost_after_picking_eaches", expr("short_eaches - unallocated_eaches")
        )
        .withColumn("unallocated_share", ratio("unallocated_eaches", "short_eaches"))
    )


def weekly_change_by_category(
    lines: DataFrame, orders: DataFrame, outlets: DataFrame, products: DataFrame
) -> DataFrame:
    """Decompose each region's week-on-week change in fill rate into per-category contributions.

    A category's shortfall share is its undelivered eaches divided by the region's ordered eaches for that week.
    Its contribution is the decrease in that share, so the contributions sum to ``region_change``.
    """
    eligible_orders = reportable_orders(orders, outlets).filter(
        "order_date IS NOT NULL AND region_id IS NOT NULL"
    )
    weekly_totals = (
        lines.filter("ordered_eaches IS NOT NULL AND delivered_eaches IS NOT NULL")
        .join(products.select("product_id", "category"), "product_id", "left")
        .join(
            eligible_orders.select(
                "order_id", "region_id", week_start("order_date").alias("week")
            ),
            "order_id",
        )
        .groupBy("region_id", "week", "category")
        .agg(
            expr("sum(ordered_eaches) AS wanted"),
            expr("sum(ordered_eaches - delivered_eaches) AS missed"),
        )
    )
    # Emit each row twice: once for its own week and once as the baseline for the following week.
    stacked = weekly_totals.selectExpr(
        "region_id",
        "category",
        """stack(2, week, wanted, missed, 0L, 0L, date_add(week, 7), 0L, 0L, wanted, missed)
           AS (week_start, ordered, short, ordered_before, short_before)""",
    )
    measures = ["ordered", "short", "ordered_before", "short_before"]
    region_week_window = Window.partitionBy("region_id", "week_start")
    return (
        stacked.groupBy("region_id", "week_start", "category")
        .agg(*sums(*measures))
        .withColumns(
            {
                f"region_{name}": F.sum(name).over(region_week_window)
                for name in measures
            }
        )
        .filter("region_ordered > 0 AND region_ordered_before > 0")
        .selectExpr(
            "region_id",
            "week_start",
            "category",
            "short_before / region_ordered_before - short / region_ordered AS contribution",
            "region_short_before / region_ordered_before - region_short / region_ordered AS region_change",
        )
    )


def _outlet_totals(
    lines: DataFrame,
    orders: DataFrame,
    outlets: DataFrame,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Sum eaches per live outlet and ``extra_keys``, pre-aggregating before each join to avoid key skew."""
    outlet_details = filter_live_outlets(outlets).selectExpr(
        "outlet_id", "outlet_code", "outlet_name", "city_clean AS city", "region_id"
    )
    order_totals = exclude_cancelled_orders(orders).join(
        eaches_by_order(lines), "order_id"
    )
    return (
        order_totals.groupBy("outlet_id", *extra_keys)
        .agg(*sums(*EACHES_COLUMNS))
        .join(outlet_details, "outlet_id")
    )


def _aggregate_fill_rate(outlet_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        outlet_totals.groupBy(*keys)
        .agg(*sums(*EACHES_COLUMNS))
        .filter("ordered_eaches > 0")
        .select("*", eaches_rate())
    )
