"""Temperature excursion rates and costs.

A reliable excursion flag should be rare on deliveries without chilled goods. These metrics report both
chilled and non-chilled deliveries to reveal when the flag is driven by something other than the cold chain.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, trunc, when

from supplymart.functions.numbers import sum_money, sum_money_or_zero, percent, ratio
from supplymart.functions.times import format_month
from supplymart.operators.cleaning import distinct_deliveries
from supplymart.operators.levels import totals_by_level
from supplymart.operators.orders import first_delivery_by_order
from supplymart.operators.shuffles import skew_safe_join
from supplymart.operators.timeliness import is_late


def flag_chilled_orders(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute ``has_chilled_item`` (1 or 0) for each order with at least one known product."""
    matched_lines = lines.join(
        products.select("product_id", "is_chilled"), "product_id"
    )
    return matched_lines.groupBy("order_id").agg(
        expr("max(IF(is_chilled = 1, 1, 0)) AS has_chilled_item")
    )


def tag_chilled_deliveries(
    deliveries: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Add ``has_chilled_item`` to delivery rows, dropping those with no order line for a known product."""
    return skew_safe_join(deliveries, flag_chilled_orders(lines, products), "order_id")


def excursion_rates(
    deliveries: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute excursions per 100 delivery rows, with and without chilled goods."""
    return (
        _excursion_flags_by_order(deliveries, lines, products)
        .groupBy("has_chilled_item")
        .agg(
            F.sum("deliveries").alias("total_deliveries"),
            F.sum("excursions").alias("excursion_count"),
        )
        .withColumn(
            "excursions_per_100", percent("excursion_count", "total_deliveries")
        )
    )


def compare_monthly_excursion_rates(
    deliveries: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare chilled and non-chilled excursion rates by order month, with an ``all`` total row."""
    segments = {"chilled": 1, "non_chilled": 0}
    measures = {
        f"{segment}_{metric}": f"sum(IF(has_chilled_item = {flag}, {metric}, 0))"
        for segment, flag in segments.items()
        for metric in ("deliveries", "readings", "excursions")
    }
    monthly = (
        _excursion_flags_by_order(deliveries, lines, products)
        .join(orders.select("order_id", "order_date"), "order_id", "left")
        .groupBy(trunc("order_date", "month").alias("first_day"))
        .agg(*(expr(sql).alias(name) for name, sql in measures.items()))
        .withColumn("label", coalesce(format_month("first_day"), lit("unknown")))
    )
    rate_template = "IF({0}_readings > 0, 100 * {0}_excursions / {0}_deliveries, NULL) AS {0}_per_100"
    return totals_by_level(
        monthly, {"month": "label", "all": None}, list(measures), always="all"
    ).selectExpr(
        "coalesce(member_id, level) AS month",
        *(f"{segment}_deliveries" for segment in segments),
        *map(rate_template.format, segments),
    )


def get_monitored_deliveries(
    deliveries: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    *columns: str,
) -> DataFrame:
    """Return distinct deliveries whose excursion flag is 0 or 1, with ``has_chilled_item`` and ``temp_monitoring``."""
    readings = distinct_deliveries(
        deliveries.filter("temperature_excursion_flag IN (0, 1)"),
        "order_id",
        "warehouse_id",
        "temperature_excursion_flag",
        *columns,
    )
    return (
        skew_safe_join(
            readings,
            flag_chilled_orders(lines, products.filter("is_chilled = 1")),
            "order_id",
            "left",
        )
        .withColumn("has_chilled_item", expr("has_chilled_item IS NOT NULL"))
        .join(
            warehouses.select("warehouse_id", "temp_monitoring"), "warehouse_id", "left"
        )
    )


def excursion_rate_by_segment(
    deliveries: DataFrame, lines: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Compute the excursion rate by cargo, vendor, monitoring and lateness, and its ``lift`` over the overall rate."""
    readings = get_monitored_deliveries(
        deliveries, lines, products, warehouses, "telematics_vendor", "delay_minutes"
    )
    segment_counts = readings.groupBy(
        expr("IF(has_chilled_item, 'chilled', 'other') AS cargo"),
        col("telematics_vendor").alias("vendor"),
        col("temp_monitoring").alias("monitoring"),
        when(is_late(), "late")
        .when(col("delay_minutes").isNotNull(), "not_late")
        .alias("lateness"),
    ).agg(
        count("*").alias("deliveries"),
        F.sum("temperature_excursion_flag").alias("excursions"),
    )
    factors = {name: name for name in ("cargo", "vendor", "monitoring", "lateness")}
    factor_window = Window.partitionBy("factor")
    overall_rate = percent(
        F.sum("excursions").over(factor_window), F.sum("deliveries").over(factor_window)
    )
    return (
        totals_by_level(
            segment_counts,
            factors,
            ["deliveries", "excursions"],
            names=("factor", "value"),
        )
        .withColumn("per_100", percent("excursions", "deliveries"))
        .withColumn("lift", ratio("per_100", overall_rate))
    )


def cold_chain_returns(returns: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Aggregate COLD_CHAIN credit by warehouse and month, including the amount confirmed by a recorded excursion."""
    claims = returns.filter("return_reason_code = 'COLD_CHAIN'")
    return (
        skew_safe_join(claims, first_delivery_by_order(deliveries), "order_id", "left")
        .groupBy("warehouse_id", trunc("return_date", "month").alias("month"))
        .agg(
            count("*").alias("return_count"),
            count_if("had_excursion").alias("confirmed_count"),
            sum_money_or_zero("credit_note_value_inr").alias("credit_value_inr"),
            sum_money_or_zero(
                expr("IF(had_excursion, credit_note_value_inr, NULL)")
            ).alias("confirmed_credit_inr"),
        )
    )


def get_excursion_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return delivery rows that had an excursion, with the columns needed for alerts."""
    flagged = deliveries.filter("temperature_excursion_flag = 1")
    return flagged.select(
        "delivery_id", "order_id", "warehouse_id", "route_id", "recorded_at"
    )


def value_at_risk(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the count and value of chilled lines per order, omitting orders that have none."""
    return (
        lines.join(products.filter("is_chilled = 1"), "product_id", "left_semi")
        .groupBy("order_id")
        .agg(
            count("*").alias("chilled_lines"),
            sum_money("line_value_inr").alias("value_at_risk_inr"),
        )
    )


def _excursion_flags_by_order(
    deliveries: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    counts_by_order = deliveries.groupBy("order_id").agg(
        expr("count(*) AS deliveries"),
        expr("count(temperature_excursion_flag) AS readings"),
        expr("sum(temperature_excursion_flag) AS excursions"),
    )
    return counts_by_order.join(flag_chilled_orders(lines, products), "order_id")
