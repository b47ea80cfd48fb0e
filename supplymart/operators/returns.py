"""Product return metrics and credit reconciliation. Credit-note rows are not deduplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, first, isnull, lit

from supplymart.functions.numbers import (
    MONEY_SUM_TYPE,
    sum_money,
    sum_money_or_zero,
    percent,
)
from supplymart.operators.levels import totals_by_level
from supplymart.operators.orders import exclude_cancelled_orders
from supplymart.operators.ranking import rank_small_table
from supplymart.operators.shuffles import skew_safe_join

CREDIT_TOLERANCE_INR = 1
_CLAIM_KEY = ("order_id", "product_id")


def by_class_and_reason(returns: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate count, quantity and credit per ABC class and reason, from ``cleaning.normalize_return_sign`` output."""
    return (
        returns.join(products.select("product_id", "abc_class"), "product_id")
        .groupBy("abc_class", "return_reason_code")
        .agg(
            count("*").alias("return_count"),
            F.sum("return_qty_abs").alias("total_return_qty"),
            sum_money("credit_note_value_inr").alias("total_credit_note_value_inr"),
        )
    )


def rank_by_credit(summary: DataFrame) -> DataFrame:
    """Rank the output of ``by_class_and_reason`` by total credit value, descending."""
    return rank_small_table(
        summary,
        [desc("total_credit_note_value_inr"), "abc_class", "return_reason_code"],
    )


def credit_share_of_dispatched_value(
    returns: DataFrame, lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute credit as a percentage of dispatched value per category, with the reason that has the highest credit.

    A line's dispatched value is its ordered value prorated by the fraction delivered.
    """
    categories = products.select("product_id", "category")
    dispatched_by_product = (
        lines.filter("ordered_qty > 0")
        .join(exclude_cancelled_orders(orders), "order_id", "left_semi")
        .groupBy("product_id")
        .agg(expr("sum(double(line_value_inr) * delivered_qty / ordered_qty) AS value"))
    )
    dispatched_by_category = (
        categories.join(dispatched_by_product, "product_id", "left")
        .groupBy("category")
        .agg(expr("coalesce(sum(value), 0) AS dispatch_value_inr"))
    )
    highest_credit_first = Window.partitionBy("returned_category").orderBy(
        isnull("reason"), desc("credit"), "reason"
    )
    credit_by_category = (
        returns.join(categories, "product_id")
        .groupBy(
            col("category").alias("returned_category"),
            col("return_reason_code").alias("reason"),
        )
        .agg(sum_money_or_zero("credit_note_value_inr").alias("credit"))
        .withColumn("leading_reason", first("reason").over(highest_credit_first))
        .groupBy("returned_category", "leading_reason")
        .agg(F.sum("credit").alias("credit"))
    )
    credit_value = coalesce("credit", lit(0)).cast(MONEY_SUM_TYPE)
    return dispatched_by_category.join(
        credit_by_category, expr("category <=> returned_category"), "left"
    ).select(
        "category",
        "dispatch_value_inr",
        credit_value.alias("credit_value_inr"),
        percent(credit_value, "dispatch_value_inr").alias("returns_pct"),
        "leading_reason",
    )


def negative_share_by_segment(returns: DataFrame) -> DataFrame:
    """Compute the share of negative quantities by reason and by disposition. A uniform share indicates sign noise."""
    counts = returns.groupBy("return_reason_code", "disposition").agg(
        expr("count(*) AS return_count"),
        expr("count_if(return_qty < 0) AS negative_count"),
    )
    segments = {
        "reason": "return_reason_code",
        "disposition": "disposition",
        "all": None,
    }
    totals = totals_by_level(
        counts,
        segments,
        ["return_count", "negative_count"],
        ("segment", "value"),
        always="all",
    )
    return totals.withColumn(
        "negative_pct", coalesce(percent("negative_count", "return_count"), lit(0.0))
    )


def find_duplicate_credit_notes(returns: DataFrame) -> DataFrame:
    """Find duplicated credit notes, with their distinct row count (``versions``) and credit from exact duplicates."""
    return (
        returns.groupBy(returns.columns)
        .agg(count("*").alias("copies"))
        .groupBy("credit_note_id")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("versions"),
            sum_money_or_zero(expr("credit_note_value_inr * (copies - 1)")).alias(
                "surplus_credit_inr"
            ),
        )
        .filter("row_count > 1")
    )


def reconcile_credit(
    returns: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    tolerance_inr: int = CREDIT_TOLERANCE_INR,
) -> DataFrame:
    """Reconcile credit against dispatched value per order and product, assigning the first ``verdict`` that applies.

    ``no_order``: the order is unknown. ``not_ordered``: it has no line for the product. ``unvalued``: a matching line
    cannot be valued. ``over_credited``: the credit exceeds the value by at least the tolerance. Otherwise ``covered``.
    """
    claims = returns.groupBy(*_CLAIM_KEY).agg(
        count("*").alias("note_rows"),
        sum_money_or_zero("credit_note_value_inr").alias("credit_inr"),
    )
    claimed_lines = skew_safe_join(
        lines, claims.select(*_CLAIM_KEY), _CLAIM_KEY, "left_semi"
    ).withColumn("value", _dispatched_value())
    dispatched = claimed_lines.groupBy(*_CLAIM_KEY).agg(
        sum_money("value").alias("value"), expr("every(value IS NOT NULL)")
    )
    claims_with_order_flag = claims.join(
        orders.selectExpr("order_id", "true AS has_order"), "order_id", "left"
    )
    return (
        claims_with_order_flag.join(
            dispatched.toDF(*_CLAIM_KEY, "value", "is_valued"), list(_CLAIM_KEY), "left"
        )
        .selectExpr(
            *claims.columns,
            "IF(has_order AND is_valued, value, NULL) AS dispatched_inr",
            f"""CASE WHEN has_order IS NULL THEN 'no_order'
                     WHEN is_valued IS NULL THEN 'not_ordered'
                     WHEN NOT is_valued THEN 'unvalued'
                     WHEN credit_inr - value >= {tolerance_inr:d} THEN 'over_credited'
                     ELSE 'covered' END AS verdict""",
        )
        .withColumn(
            "excess_inr",
            expr("IF(verdict = 'over_credited', credit_inr - dispatched_inr, NULL)"),
        )
        .withColumn("excess_inr", col("excess_inr").cast(MONEY_SUM_TYPE))
    )


def find_unreconciled_credit_notes(
    returns: DataFrame, reconciled: DataFrame
) -> DataFrame:
    """Return the credit-note rows that ``reconcile_credit`` did not mark as ``covered``, with their ``verdict``."""
    unreconciled = reconciled.filter("verdict <> 'covered'").select(
        *_CLAIM_KEY, "verdict"
    )
    return skew_safe_join(returns, unreconciled, _CLAIM_KEY, nulls_match=True)


def _dispatched_value() -> Column:
    """Prorate a line's value by the fraction delivered, rounded exactly to the paisa with ties away from zero."""
    numerator = "CAST(line_value_inr * 100 AS decimal(18, 0)) * CAST(delivered_qty AS decimal(19, 0))"
    remainder = f"({numerator}) % ordered_qty"
    paise = f"({numerator} - {remainder}) / ordered_qty + IF(2 * abs({remainder}) >= ordered_qty, int(sign({remainder})), 0)"
    return expr(
        f"IF(ordered_qty > 0, try_cast(({paise}) / 100 AS {MONEY_SUM_TYPE}), NULL)"
    )
