"""Sales metrics: order value by product, orders for discontinued products, outlet reach and shortages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
)

from supplymart.functions.numbers import sum_money
from supplymart.functions.times import format_month
from supplymart.operators.orders import filter_live_outlets, exclude_cancelled_orders
from supplymart.operators.ranking import rank_top_n
from supplymart.workspace import checkpoint

# 2^13 HyperLogLog registers give a standard error of about 1.2 percent in at most 8 kB.
REACH_SKETCH_BITS = 13
FREQUENT_SHORTAGE_SHARE = 0.00015


def value_by_product(lines: DataFrame) -> DataFrame:
    """Compute ``total_order_value_inr`` per product over the given lines, regardless of order status."""
    lines_with_product = lines.filter("product_id IS NOT NULL")
    return lines_with_product.groupBy("product_id").agg(
        sum_money("line_value_inr").alias("total_order_value_inr")
    )


def top_products_by_value(lines: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` products by total order value."""
    return rank_top_n(
        value_by_product(lines), [desc("total_order_value_inr"), "product_id"], n
    )


def discontinued_orders(
    lines: DataFrame, orders: DataFrame, outlets: DataFrame, products: DataFrame
) -> DataFrame:
    """Summarize orders placed after a product was discontinued, per live outlet and product."""
    discontinued = products.filter("discontinued_date IS NOT NULL").select(
        "product_id", "sku_code", "discontinued_date"
    )
    per_outlet_product = (
        lines.join(discontinued, "product_id")
        .join(exclude_cancelled_orders(orders), "order_id")
        .filter("order_date > discontinued_date")
        .groupBy("outlet_id", "product_id", "sku_code", "discontinued_date")
        .agg(
            expr("count(DISTINCT order_id) AS order_count"),
            expr("min(order_date) AS first_order_date"),
            expr("max(order_date) AS last_order_date"),
            sum_money("line_value_inr").alias("line_value_inr"),
        )
    )
    return per_outlet_product.join(filter_live_outlets(outlets), "outlet_id").select(
        "outlet_id", "product_id", "outlet_code", *per_outlet_product.columns[2:]
    )


def estimate_outlet_reach(
    lines: DataFrame, orders: DataFrame, sketch_bits: int = REACH_SKETCH_BITS
) -> DataFrame:
    """Estimate the distinct outlet count per product, for each month and for ``all``.

    The monthly HyperLogLog sketches are merged for the overall estimate, so the lines are aggregated only once.
    """
    valid_orders = exclude_cancelled_orders(orders).filter(
        "outlet_id IS NOT NULL AND order_date IS NOT NULL"
    )
    monthly_sketches = (
        lines.filter("product_id IS NOT NULL")
        .join(
            valid_orders.select(
                "order_id", "outlet_id", trunc("order_date", "month").alias("month")
            ),
            "order_id",
        )
        .groupBy("product_id", "month")
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("outlet_id", sketch_bits).alias("sketch"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "period", explode(array(format_month("month"), lit("all")))
        )
        .groupBy("product_id", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("outlet_estimate"),
        )
    )


def find_frequent_shortages(
    lines: DataFrame, orders: DataFrame, min_share: float = FREQUENT_SHORTAGE_SHARE
) -> DataFrame:
    """Find outlet and product pairs that account for at least ``min_share`` of all short-delivered lines.

    The counts are exact. The join to look up each line's outlet already shuffles these lines, so a heavy-hitter
    sketch would save little.
    """
    shortage_counts = checkpoint(
        lines.filter("product_id IS NOT NULL AND delivered_qty < ordered_qty")
        .join(
            exclude_cancelled_orders(orders).filter("outlet_id IS NOT NULL"), "order_id"
        )
        .groupBy("outlet_id", "product_id")
        .agg(count("*").alias("short_lines"))
    )
    with_total = shortage_counts.withColumn(
        "total_short_lines", shortage_counts.agg(F.sum("short_lines")).scalar()
    )
    return with_total.filter(col("short_lines") >= min_share * col("total_short_lines"))
