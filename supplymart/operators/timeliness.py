"""On-time-in-full (OTIF), lateness and delay metrics, all based on the stored ``delay_minutes``.

"In full" means that the delivery's status is DELIVERED. A delivery with a null delay or status is not
OTIF but still counts in the denominator.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, desc, expr, percentile_approx

from supplymart.functions.numbers import ratio, sums
from supplymart.operators.cleaning import distinct_deliveries
from supplymart.operators.levels import explode_by_level, totals_by_level
from supplymart.operators.orders import orders_of_live_outlets
from supplymart.operators.ranking import rank_all, rank_small_table, rank_top_n
from supplymart.operators.shuffles import skew_safe_join

GRACE_MINUTES = 60
LATE_MINUTES = 120
# A route needs this many deliveries to be evaluated, and is chronically late above this share of late deliveries.
MIN_ROUTE_DELIVERIES = 10
CHRONIC_LATE_SHARE = 0.10
# The relative rank error of percentile_approx is at most 1 / accuracy.
PERCENTILE_ACCURACY = 1000


def is_otif(grace_minutes: int = GRACE_MINUTES) -> Column:
    return expr(
        f"(delivery_status = 'DELIVERED' AND delay_minutes <= {grace_minutes:d}) IS TRUE"
    )


def is_late(late_minutes: int = LATE_MINUTES) -> Column:
    return expr(f"(delay_minutes > {late_minutes:d}) IS TRUE")


def is_chronically_late(threshold: float = CHRONIC_LATE_SHARE) -> Column:
    """Return a predicate for ``route_lateness`` rows whose late share exceeds ``threshold``."""
    return col("pct_late_over_2hr") > threshold


def otif_by_region(
    deliveries: DataFrame, orders: DataFrame, outlets: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compute strict and grace-period OTIF for the live outlets of each known region.

    This is the long-standing published metric: the numerator counts rows, including resent duplicates, while
    the denominator counts distinct deliveries. ``otif_by_level`` deduplicates deliveries in both.
    """
    per_delivery = deliveries.groupBy("delivery_id", "order_id").agg(
        count_if(is_otif()).alias("otif_count_60min_grace"),
        count_if(is_otif(0)).alias("otif_count_strict"),
    )
    per_outlet = (
        per_delivery.join(orders, "order_id")
        .groupBy("outlet_id")
        .agg(
            count("*").alias("total_deliveries"),
            *sums("otif_count_60min_grace", "otif_count_strict"),
        )
    )
    return (
        orders_of_live_outlets(per_outlet, outlets)
        .groupBy("region_id")
        .agg(*sums(*per_outlet.columns[1:]))
        .join(regions, "region_id")
        .selectExpr(
            "region_id",
            "region_name",
            "total_deliveries",
            "otif_count_60min_grace",
            "otif_count_60min_grace / total_deliveries AS otif_rate_60min_grace",
            "otif_count_strict / total_deliveries AS otif_rate_strict",
        )
    )


def rank_regions(otif: DataFrame) -> DataFrame:
    """Rank the rows of ``otif_by_region``, worst first."""
    return rank_small_table(otif, ["otif_rate_60min_grace", "region_id"])


def otif_by_level(
    deliveries: DataFrame, orders: DataFrame, outlets: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute status-based and quantity-based OTIF per region, warehouse, route and outlet."""
    fill_flags = lines.groupBy("order_id").agg(
        expr("bool_and((delivered_qty >= ordered_qty) IS TRUE) AS all_filled")
    )
    per_order = orders_of_live_outlets(orders, outlets).join(
        fill_flags, "order_id", "left"
    )
    per_delivery = distinct_deliveries(
        deliveries, "order_id", "warehouse_id", "route_id", is_otif().alias("is_otif")
    )
    indicators = skew_safe_join(per_delivery, per_order, "order_id").selectExpr(
        "*",
        "1 AS deliveries",
        "int(is_otif) AS otif_count",
        "int(is_otif AND all_filled IS TRUE) AS full_quantity_count",
    )
    levels = {name: f"{name}_id" for name in ("region", "warehouse", "route", "outlet")}
    return totals_by_level(
        indicators, levels, ["deliveries", "otif_count", "full_quantity_count"]
    ).selectExpr(
        "*",
        "otif_count / deliveries AS otif_rate",
        "full_quantity_count / deliveries AS full_quantity_rate",
    )


def delivery_outcomes_by_order(deliveries: DataFrame) -> DataFrame:
    """Count each order's distinct deliveries and how many were OTIF, late or had a temperature excursion."""
    per_delivery = distinct_deliveries(
        deliveries,
        "order_id",
        is_otif().alias("is_otif"),
        is_late().alias("is_late"),
        "temperature_excursion_flag",
    )
    return per_delivery.groupBy("order_id").agg(
        expr("count(*) AS deliveries"),
        expr("count_if(is_otif) AS otif_count"),
        expr("count_if(is_late) AS late_deliveries"),
        expr("count_if(temperature_excursion_flag = 1) AS excursions"),
    )


def route_lateness(
    deliveries: DataFrame,
    min_deliveries: int = MIN_ROUTE_DELIVERIES,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Compute the fraction of each route's delivery rows that were more than two hours late."""
    return (
        deliveries.groupBy("route_id", *also_by)
        .agg(
            count("*").alias("total_deliveries"),
            count_if(is_late()).alias("late_over_2hr_count"),
        )
        .filter(col("total_deliveries") >= min_deliveries)
        .selectExpr("*", "late_over_2hr_count / total_deliveries AS pct_late_over_2hr")
    )


def rank_routes(routes: DataFrame) -> DataFrame:
    """Rank all rows of ``route_lateness``, worst first, flagging chronically late routes in ``over_bar``."""
    return rank_all(
        routes.withColumn("over_bar", is_chronically_late()), _worst_route_first()
    )


def worst_routes(routes: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` routes in ``rank_routes`` order, without ranking the rest."""
    return rank_top_n(routes, _worst_route_first(), n)


def delay_profile(
    deliveries: DataFrame, orders: DataFrame, outlets: DataFrame
) -> DataFrame:
    """Compute the mean delay per region and for the network. Similar means suggest a systemic cause."""
    measures = ["delivery_rows", "timed_rows", "minutes"]
    per_order = deliveries.groupBy("order_id").agg(
        expr("count(*) AS delivery_rows"),
        expr("count(delay_minutes) AS timed_rows"),
        expr("sum(delay_minutes) AS minutes"),
    )
    with_region = per_order.join(orders_of_live_outlets(orders, outlets), "order_id")
    return totals_by_level(
        with_region,
        {"region": "region_id", "network": None},
        measures,
        always="network",
    ).select(
        "level",
        col("member_id").alias("region_id"),
        "delivery_rows",
        "timed_rows",
        ratio("minutes", "timed_rows").alias("mean_delay_minutes"),
    )


def delay_percentiles(
    deliveries: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Compute approximate p50, p90 and p99 delays for the network, each warehouse and each route.

    The quantile sketches are merged map-side, so the network level costs no more than a route.
    """
    levels = {"network": None, "warehouse": "warehouse_id", "route": "route_id"}
    return (
        explode_by_level(deliveries.filter("delay_minutes IS NOT NULL"), levels)
        .groupBy("level", "member_id")
        .agg(
            count("*").alias("delivery_rows"),
            percentile_approx("delay_minutes", [0.5, 0.9, 0.99], accuracy).alias(
                "delays"
            ),
        )
        .selectExpr(
            "level",
            "member_id",
            "delivery_rows",
            "delays[0] AS p50_minutes",
            "delays[1] AS p90_minutes",
            "delays[2] AS p99_minutes",
        )
    )


def _worst_route_first() -> list[Column | str]:
    return [desc("pct_late_over_2hr"), "route_id"]
