"""The parts of each published figure at a fine grain, so that it can be summed for any scope and level.

Every result but the prices has a ``day``, the levels that apply to it, and totals that add up. Summed over
everything, they give the same figures as the standing reports.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, explode, lit

from supplymart.functions.numbers import sums
from supplymart.operators.cold_chain import tag_chilled_deliveries
from supplymart.operators.fill_rate import weekly_change_by_category
from supplymart.operators.levels import union_all
from supplymart.operators.orders import (
    eaches_and_cases_by_order,
    first_delivery_by_order,
    filter_live_outlets,
    exclude_cancelled_orders,
)
from supplymart.operators.price_gaps import get_lowest_prices
from supplymart.operators.sales import top_products_by_value
from supplymart.operators.timeliness import is_late, is_otif

# The cities that the price trackers cover, as their listings spell them.
TRACKED_CITIES = ("mumbai", "delhi", "bengaluru", "chennai")
RANKED_PRODUCTS = 1000


def fill_detail(
    lines: DataFrame,
    orders: DataFrame,
    outlets: DataFrame,
    regions: DataFrame,
    deliveries: DataFrame,
) -> DataFrame:
    """Ordered and delivered eaches and cases per reportable order, under its first delivery's warehouse and route."""
    shipped = first_delivery_by_order(deliveries).drop("had_excursion")
    per_order = eaches_and_cases_by_order(lines).join(shipped, "order_id", "left")
    return _join_order_dimensions(
        per_order,
        exclude_cancelled_orders(orders),
        filter_live_outlets(outlets),
        regions,
        "inner",
    )


def otif_detail(
    deliveries: DataFrame, orders: DataFrame, outlets: DataFrame, regions: DataFrame
) -> DataFrame:
    """Per delivery to a live outlet of a known region, its rows that were on time and in full."""
    trips = deliveries.groupBy(
        "delivery_id", "order_id", "warehouse_id", "route_id"
    ).agg(
        count_if(is_otif()).alias("on_time"),
        count_if(is_otif(0)).alias("strictly_on_time"),
        lit(1).alias("deliveries"),
    )
    return _join_order_dimensions(
        trips, orders, filter_live_outlets(outlets), regions, "inner"
    ).filter("region_name IS NOT NULL")


def lateness_detail(
    deliveries: DataFrame, orders: DataFrame, outlets: DataFrame, regions: DataFrame
) -> DataFrame:
    """Every delivery row, and whether it was ``late``. Those without an order are added up."""
    rows = deliveries.select(
        "order_id", "warehouse_id", "route_id", is_late().cast("int").alias("late")
    )
    return _left_join_order_dimensions(
        rows.withColumn("deliveries", lit(1)),
        ("late", "deliveries"),
        orders,
        outlets,
        regions,
    )


def excursion_detail(
    deliveries: DataFrame,
    orders: DataFrame,
    outlets: DataFrame,
    regions: DataFrame,
    lines: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Every delivery row with chilled goods, and its ``excursions``."""
    chilled = tag_chilled_deliveries(
        deliveries, lines, products.filter("is_chilled = 1")
    ).selectExpr(
        "order_id",
        "warehouse_id",
        "route_id",
        "temperature_excursion_flag AS excursions",
        "1 AS chilled_deliveries",
    )
    return _join_order_dimensions(chilled, orders, outlets, regions, "left")


def returns_detail(
    returns: DataFrame,
    orders: DataFrame,
    outlets: DataFrame,
    regions: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Every credit note for a known product, on the day of the return. Those without an order are added up."""
    notes = returns.selectExpr(
        "order_id",
        "product_id",
        "return_date",
        "return_reason_code",
        "credit_note_value_inr AS credit_inr",
        "1 AS credit_notes",
    )
    placed = _left_join_order_dimensions(
        notes, ("credit_inr", "credit_notes"), orders, outlets, regions
    )
    dated = placed.drop("day").withColumnRenamed("return_date", "day")
    return dated.join(
        products.select("product_id", "category", "abc_class"), "product_id"
    ).drop("product_id")


def weekly_change_detail(
    lines: DataFrame,
    orders: DataFrame,
    outlets: DataFrame,
    regions: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """The percentage ``points`` by which each category moved a region's fill rate, on the Sunday that ends the week."""
    changes = weekly_change_by_category(lines, orders, outlets, products)
    return changes.join(
        regions.select("region_id", "region_name"), "region_id"
    ).selectExpr(
        "region_id",
        "region_name",
        "category",
        "date_add(week_start, 6) AS day",
        "100 * contribution AS points",
        "100 * region_change AS region_points",
    )


def price_detail(gaps: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every product in every tracked city, with any trusted price there and, for a best seller, its ``value_rank``."""
    ranks = top_products_by_value(lines, RANKED_PRODUCTS).selectExpr(
        "product_id", "rank AS value_rank"
    )
    listed = products.select("product_id", "sku_code", "mrp_inr").join(
        ranks, "product_id", "full"
    )
    in_cities = listed.withColumn("city", explode(lit(list(TRACKED_CITIES))))
    return in_cities.join(
        get_lowest_prices(gaps).drop("our_mrp_inr"), ["product_id", "city"], "left"
    )


def _join_order_dimensions(
    facts: DataFrame,
    orders: DataFrame,
    outlets: DataFrame,
    regions: DataFrame,
    how: str,
) -> DataFrame:
    """Add the order's ``day``, outlet and region. Orders are joined first, while the facts lie in their buckets."""
    shops = outlets.selectExpr(
        "outlet_id",
        "outlet_code",
        "city_clean AS city",
        "region_id",
        "status <=> 'CLOSED' AS is_closed",
    )
    located = shops.join(
        regions.select("region_id", "region_name"), "region_id", "left"
    )
    dated = facts.join(
        orders.selectExpr("order_id", "outlet_id", "order_date AS day"), "order_id", how
    )
    return dated.join(located, "outlet_id", how)


def _left_join_order_dimensions(
    facts: DataFrame,
    totals: Sequence[str],
    orders: DataFrame,
    outlets: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """Rows without an order all lie in one bucket. Adding up their ``totals`` apart has them read in even splits."""
    placed = _join_order_dimensions(
        facts.filter("order_id IS NOT NULL"), orders, outlets, regions, "left"
    )
    unplaced = (
        facts.filter("order_id IS NULL")
        .groupBy(facts.drop("order_id", *totals).columns)
        .agg(*sums(*totals))
    )
    return union_all([placed, unplaced])
