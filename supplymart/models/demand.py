"""Top-down forecast of weekly demand per product category, using exponential smoothing.

Total network volume changes quickly and has little noise, while a category's share changes slowly and is
noisy. The forecast is therefore the total smoothed with a short half-life times the share smoothed with a long one.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, expr, floor, lit, posexplode

from supplymart.operators.orders import exclude_cancelled_orders
from supplymart.periods import ONE_DAY

HORIZON_WEEKS = 4
BASELINE_WEEKS = 8
VOLUME_HALF_LIFE_WEEKS = 6
SHARE_HALF_LIFE_WEEKS = 26


def forecast_by_category(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    first_week: date,
    horizon_weeks: int = HORIZON_WEEKS,
) -> DataFrame:
    """Forecast ordered eaches for ``horizon_weeks`` weeks from the Monday ``first_week``, using only earlier orders.

    The output also includes a baseline (the simple mean of the previous eight weeks) and the actual demand
    recorded for each week.
    """
    if first_week.weekday() != 0:
        raise ValueError(
            f"A forecast starts on a Monday, but {first_week} is a {first_week:%A}"
        )
    eligible_orders = exclude_cancelled_orders(orders).filter(
        col("order_date") < first_week + 7 * horizon_weeks * ONE_DAY
    )
    # Week 0 is the first forecast week, so historical weeks are negative.
    week_no = floor(datediff("order_date", lit(first_week)) / 7).alias("week_no")
    categories = products.filter("category IS NOT NULL").select(
        "product_id", "category"
    )
    weekly_demand = (
        lines.join(categories, "product_id")
        .join(eligible_orders.select("order_id", week_no), "order_id")
        .groupBy("category", "week_no")
        .agg(F.sum("ordered_eaches").alias("eaches"))
    )

    def decayed_sum_sql(half_life: int) -> str:
        return f"sum(eaches * pow(0.5D, (-1 - week_no) / {half_life})) FILTER (WHERE week_no < 0)"

    actuals_sql = ", ".join(
        f"coalesce(sum(eaches) FILTER (WHERE week_no = {week}), 0)"
        for week in range(horizon_weeks)
    )
    category_stats = (
        weekly_demand.unionByName(
            categories.select("category"), allowMissingColumns=True
        )
        .groupBy("category")
        .agg(
            expr(f"array({actuals_sql}) AS actuals"),
            expr(
                f"sum(eaches) FILTER (WHERE week_no BETWEEN -{BASELINE_WEEKS} AND -1) AS baseline_total"
            ),
            expr(f"{decayed_sum_sql(VOLUME_HALF_LIFE_WEEKS)} AS recent"),
            expr(f"{decayed_sum_sql(SHARE_HALF_LIFE_WEEKS)} AS long_run"),
            expr("max(-week_no) AS weeks_known"),
        )
    )
    decay_sql = f"pow(0.5D, 1 / {VOLUME_HALF_LIFE_WEEKS})"
    volume_sql = f"try_divide(sum(recent) OVER () * (1 - {decay_sql}), 1 - pow({decay_sql}, max(weeks_known) OVER ()))"
    share_sql = "try_divide(long_run, sum(long_run) OVER ())"
    return (
        category_stats.withColumn(
            "forecast", expr(f"greatest({volume_sql} * {share_sql}, 0D)")
        )
        .select("*", posexplode("actuals").alias("week_no", "actual_eaches"))
        .select(
            "category",
            date_add(lit(first_week), col("week_no") * 7).alias("week_start"),
            "actual_eaches",
            expr(f"coalesce(baseline_total, 0) / {BASELINE_WEEKS} AS baseline_eaches"),
            col("forecast").alias("forecast_eaches"),
        )
    )
