"""Order filters for metrics, and aggregations of fact tables to one row per order.

Lines, deliveries and credit notes each have multiple rows per order. Joining two of them directly
would cause a many-to-many fan-out, so metrics pre-aggregate them with these operators.

In all operators, ``outlets`` is the dimension from ``cleaning.clean_outlets`` and ``lines``
includes the columns from ``cleaning.quantities_to_eaches``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from supplymart.functions.numbers import sums
from supplymart.functions.units import to_cases
from supplymart.operators.shuffles import broadcast_if_small, skew_safe_join


def filter_live_outlets(outlets: DataFrame) -> DataFrame:
    """Exclude test outlets, and outlets without a code since they are indistinguishable from test accounts."""
    return outlets.filter("NOT is_test")


def is_not_cancelled() -> Column:
    return expr("order_status <> 'CANCELLED'")


def exclude_cancelled_orders(orders: DataFrame) -> DataFrame:
    """Return orders whose status is neither null nor CANCELLED."""
    return orders.filter(is_not_cancelled())


def orders_of_live_outlets(orders: DataFrame, outlets: DataFrame) -> DataFrame:
    """Return orders from live outlets, including cancelled orders, with the outlet's ``region_id``."""
    return orders.join(
        filter_live_outlets(outlets).select("outlet_id", "region_id"), "outlet_id"
    )


def reportable_orders(orders: DataFrame, outlets: DataFrame) -> DataFrame:
    """Return the orders included in sales and fill-rate metrics, with the outlet's ``region_id``."""
    return orders_of_live_outlets(exclude_cancelled_orders(orders), outlets)


def with_order_date(facts: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the order date as ``ordered_on``, and ``has_order`` to distinguish missing orders from null dates."""
    order_dates = orders.selectExpr(
        "order_id", "order_date AS ordered_on", "true AS has_order"
    )
    joined = facts.join(order_dates, "order_id", "left")
    return joined.selectExpr(
        *facts.columns, "ordered_on", "has_order IS NOT NULL AS has_order"
    )


def filter_by_order_id_range(df: DataFrame, target_orders: DataFrame) -> DataFrame:
    """Pre-filter rows to the min/max ``order_id`` range of ``target_orders`` before joining to it.

    Lines have no date column to filter on, but order ids increase over time, so for a single month or load this
    prunes most rows at the scan, before any shuffle. If ids are out of order it is less selective, and the runtime
    Bloom filter sized in ``session.py`` removes the rest. Neither filter drops a matching row.
    """
    min_id, max_id = (
        target_orders.agg(agg_func("order_id")).scalar() for agg_func in (F.min, F.max)
    )
    return df.filter(col("order_id").between(min_id, max_id))


def filter_by_order_batch(df: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter rows to the orders in a materialized ``batch``. The scan skips row groups outside its id range."""
    min_id, max_id = batch.agg(F.min("order_id"), F.max("order_id")).first()
    order_ids = broadcast_if_small(batch.select("order_id").distinct())
    return skew_safe_join(
        df.filter(col("order_id").between(min_id, max_id)),
        order_ids,
        "order_id",
        "left_semi",
    )


def eaches_by_order(lines: DataFrame) -> DataFrame:
    """Aggregate ``line_count``, ``ordered_eaches`` and ``delivered_eaches`` per order."""
    return lines.groupBy("order_id").agg(
        expr("count(*) AS line_count"), *sums("ordered_eaches", "delivered_eaches")
    )


def one_line_per_order(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate lines to one per order, for metrics that only need total eaches and whether any line was chilled.

    ``product_id`` is a chilled product on the order, falling back to any known product on it, then to null.
    """
    chilled_flags = products.groupBy("product_id").agg(
        expr("bool_or(is_chilled <=> 1) AS chilled")
    )
    product_id_sql = "coalesce(min(product_id) FILTER (WHERE chilled), min(product_id) FILTER (WHERE NOT chilled))"
    return (
        skew_safe_join(
            lines.filter("order_id IS NOT NULL"), chilled_flags, "product_id", "left"
        )
        .groupBy("order_id")
        .agg(
            expr(product_id_sql).alias("product_id"),
            *sums("ordered_eaches", "delivered_eaches"),
        )
    )


def eaches_and_cases_by_order(lines: DataFrame) -> DataFrame:
    """Sum ordered and delivered quantities per order, in both eaches and cases."""
    return lines.groupBy("order_id").agg(
        *sums("ordered_eaches", "delivered_eaches"),
        F.sum(to_cases("ordered_qty")).alias("ordered_cases"),
        F.sum(to_cases("delivered_qty")).alias("delivered_cases"),
    )


def first_delivery_by_order(deliveries: DataFrame) -> DataFrame:
    """Return the warehouse and route of each order's lowest delivery id, and whether any delivery ``had_excursion``."""
    return deliveries.groupBy("order_id").agg(
        expr("min_by(warehouse_id, delivery_id) AS warehouse_id"),
        expr("min_by(route_id, delivery_id) AS route_id"),
        expr("bool_or(temperature_excursion_flag <=> 1) AS had_excursion"),
    )
