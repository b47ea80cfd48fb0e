"""Scorecards that combine service, cold-chain and financial KPIs."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from supplymart.functions.numbers import (
    sum_money_or_zero,
    percent,
    ratio,
    sums,
    sum_or_zero,
)
from supplymart.operators.fill_rate import OUTLET_DISPLAY_COLUMNS, eaches_rate
from supplymart.operators.levels import union_all
from supplymart.operators.orders import (
    eaches_by_order,
    is_not_cancelled,
    filter_live_outlets,
    orders_of_live_outlets,
    reportable_orders,
)
from supplymart.operators.timeliness import (
    is_chronically_late,
    is_otif,
    delivery_outcomes_by_order,
    route_lateness,
)
from supplymart.periods import Period, fiscal_columns

# Maps each network KPI to its (numerator, denominator) columns.
NETWORK_RATIOS = {
    "otif_rate": ("otif_count", "deliveries"),
    "fill_rate_eaches": ("delivered_eaches", "ordered_eaches"),
    "excursions_per_100_chilled": ("excursions", "chilled_deliveries"),
    "pct_routes_late": ("late_routes", "routes"),
}
_NETWORK_TOTAL_COLUMNS = tuple(
    column for operands in NETWORK_RATIOS.values() for column in operands
)


class PageSpec(NamedTuple):
    """A summary page's order date range (None for all rows) and the number of outlets it lists."""

    period: Period | None
    n_outlets: int


def network_totals(
    lines: DataFrame,
    orders: DataFrame,
    outlets: DataFrame,
    deliveries: DataFrame,
    regions: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Return one row with the numerator and denominator of each KPI in ``NETWORK_RATIOS``.

    Lines, deliveries and orders are combined in a single aggregation by order, so the lines are scanned once and
    bucketed facts are not shuffled. Only the per-outlet totals are then joined to the outlet dimension.
    """
    by_outlet = _outlet_totals(
        _order_totals(lines, orders, deliveries, products), outlets, regions
    )
    return union_all([by_outlet, _route_totals(deliveries)]).agg(
        *sums(*_NETWORK_TOTAL_COLUMNS)
    )


def network_and_worst_outlets(
    lines: DataFrame,
    orders: DataFrame,
    outlets: DataFrame,
    deliveries: DataFrame,
    regions: DataFrame,
    products: DataFrame,
    pages: Mapping[str, PageSpec],
) -> DataFrame:
    """Return each page's ``network_totals`` at ``rank`` 0, followed by the totals of its worst outlets.

    The ``period`` column holds the page name. Outlets are grouped and ordered as in ``fill_rate.worst_outlets``,
    and ``deliveries`` must include ``ordered_on``. The lines are scanned once for all pages: only the per-order
    totals are duplicated for each period that contains the order.
    """
    per_order = _explode_by_period(
        _order_totals(lines, orders, deliveries, products), "order_date", pages
    )
    # Emit each outlet's totals twice: once for the network rollup (null ``outlet``) and once for the outlet.
    rollup_keys = explode(array(lit(None), struct(*OUTLET_DISPLAY_COLUMNS)))
    parts = [
        _outlet_totals(per_order, outlets, regions, "period").withColumn(
            "outlet", rollup_keys
        ),
        _route_totals(_explode_by_period(deliveries, "ordered_on", pages), "period"),
        lines.sparkSession.range(1, numPartitions=1).select(
            explode(lit(list(pages))).alias("period")
        ),
    ]
    totals = (
        union_all(parts).groupBy("period", "outlet").agg(*sums(*_NETWORK_TOTAL_COLUMNS))
    )
    fill_rates = totals.filter("outlet IS NULL OR ordered_eaches > 0").select(
        "*", eaches_rate()
    )
    rank_window = Window.partitionBy("period").orderBy(
        isnotnull("outlet"), "fill_rate_eaches", "outlet"
    )
    # A constant limit lets each task keep only its top rows per page before the shuffle.
    max_rows = 1 + max(page.n_outlets for page in pages.values())
    top_rows = fill_rates.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= max_rows
    )
    page_limit = coalesce(
        *(when(col("period") == name, page.n_outlets) for name, page in pages.items())
    )
    ranked = top_rows.selectExpr(
        "period", "place - 1 AS rank", "outlet.*", *_NETWORK_TOTAL_COLUMNS
    )
    return ranked.filter(col("rank") <= page_limit)


def network_kpis(totals: DataFrame) -> DataFrame:
    """Compute the four network KPIs from ``network_totals``: two fractions, then two percentages.

    Each is a ratio of sums, because averaging rates would weight small and large outlets equally.
    """
    rate_fns = (ratio, ratio, percent, percent)
    return totals.select(
        *(
            fn(*operands).alias(name)
            for fn, (name, operands) in zip(rate_fns, NETWORK_RATIOS.items())
        )
    )


def kpis_by_fiscal_quarter(
    orders: DataFrame,
    outlets: DataFrame,
    regions: DataFrame,
    lines: DataFrame,
    deliveries: DataFrame,
) -> DataFrame:
    """Compute order count, fill rate and OTIF per known region and fiscal quarter of the order date.

    Cancelled orders are included in the order and delivery counts but excluded from the fill rate.
    """
    ordered, delivered = (
        F.sum(when(is_not_cancelled(), col(name)))
        for name in ("ordered_eaches", "delivered_eaches")
    )
    return (
        orders_of_live_outlets(orders.filter("order_date IS NOT NULL"), outlets)
        .join(eaches_by_order(lines), "order_id", "left")
        .join(delivery_outcomes_by_order(deliveries), "order_id", "left")
        .groupBy("region_id", *fiscal_columns("order_date"))
        .agg(
            count("*").alias("order_count"),
            ratio(delivered, ordered).alias("fill_rate_eaches"),
            sum_or_zero("deliveries").alias("deliveries"),
            ratio(F.sum("otif_count"), F.sum("deliveries")).alias("otif_rate"),
        )
        .join(regions.select("region_id"), "region_id")
    )


def daily_operations(
    orders: DataFrame,
    outlets: DataFrame,
    lines: DataFrame,
    deliveries: DataFrame,
    returns: DataFrame,
) -> DataFrame:
    """Aggregate by order date and region, attributing shortfalls, deliveries and credit to their order."""
    shortfalls = lines.groupBy("order_id").agg(
        expr("sum(greatest(ordered_eaches - delivered_eaches, 0)) AS short_eaches")
    )
    credit = returns.groupBy("order_id").agg(
        F.sum("credit_note_value_inr").alias("credit")
    )
    count_columns = ("short_eaches", "deliveries", "late_deliveries", "excursions")
    return (
        reportable_orders(orders.filter("order_date IS NOT NULL"), outlets)
        .join(shortfalls, "order_id", "left")
        .join(delivery_outcomes_by_order(deliveries), "order_id", "left")
        .join(credit, "order_id", "left")
        .groupBy("order_date", "region_id")
        .agg(
            count("*").alias("order_count"),
            sum_money_or_zero("order_value_gross_inr").alias("gross_value_inr"),
            *(sum_or_zero(name).alias(name) for name in count_columns),
            sum_money_or_zero("credit").alias("credit_value_inr"),
        )
    )


def _order_totals(
    lines: DataFrame, orders: DataFrame, deliveries: DataFrame, products: DataFrame
) -> DataFrame:
    chilled_products = products.filter("is_chilled = 1").selectExpr(
        "product_id", "true AS is_chilled"
    )
    line_items = lines.join(chilled_products, "product_id", "left").select(
        "order_id", "ordered_eaches", "delivered_eaches", "is_chilled"
    )
    per_delivery = deliveries.groupBy("delivery_id", "order_id").agg(
        lit(1).alias("trips"),
        count("*").alias("records"),
        count_if(is_otif()).alias("otif"),
        F.sum("temperature_excursion_flag").alias("flags"),
    )
    order_headers = orders.select(
        "order_id", "outlet_id", "order_date", is_not_cancelled().alias("is_counted")
    )
    return (
        union_all([line_items, per_delivery, order_headers])
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            *sums(
                "ordered_eaches",
                "delivered_eaches",
                "trips",
                "records",
                "otif",
                "flags",
            ),
            *(
                F.max(name).alias(name)
                for name in ("is_chilled", "outlet_id", "order_date", "is_counted")
            ),
        )
    )


def _outlet_totals(
    per_order: DataFrame, outlets: DataFrame, regions: DataFrame, *also_by: str
) -> DataFrame:
    per_outlet = per_order.groupBy("outlet_id", *also_by).agg(
        *sums("otif", "trips"),
        expr("sum(IF(is_counted, delivered_eaches, NULL)) AS delivered"),
        expr("sum(IF(is_counted, ordered_eaches, NULL)) AS ordered"),
        expr("sum(IF(is_chilled, flags, NULL)) AS excursions"),
        expr("sum(IF(is_chilled, records, NULL)) AS chilled_deliveries"),
    )
    known_regions = regions.selectExpr("region_id", "true AS in_region")
    live_outlets = filter_live_outlets(outlets).selectExpr(
        "outlet_id",
        "outlet_code",
        "outlet_name",
        "city_clean AS city",
        "region_id",
        "true AS is_live",
    )
    return per_outlet.join(
        live_outlets.join(known_regions, "region_id", "left"), "outlet_id", "left"
    ).selectExpr(
        *also_by,
        *OUTLET_DISPLAY_COLUMNS,
        "IF(in_region, otif, NULL) AS otif_count",
        "IF(in_region, trips, NULL) AS deliveries",
        "IF(is_live, delivered, NULL) AS delivered_eaches",
        "IF(is_live, ordered, NULL) AS ordered_eaches",
        "excursions",
        "chilled_deliveries",
    )


def _route_totals(deliveries: DataFrame, *also_by: str) -> DataFrame:
    routes = route_lateness(deliveries, also_by=also_by)
    return routes.select(
        *also_by,
        is_chronically_late().cast("int").alias("late_routes"),
        lit(1).alias("routes"),
    )


def _explode_by_period(
    df: DataFrame, date_col: str, pages: Mapping[str, PageSpec]
) -> DataFrame:
    names = (
        when(page.period.covers(date_col), name) if page.period else lit(name)
        for name, page in pages.items()
    )
    return df.withColumn("period", explode(array(*names))).filter("period IS NOT NULL")
