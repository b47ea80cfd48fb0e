"""Risk models for late deliveries, temperature excursions and incorrect product matches."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from supplymart.functions.times import iso_clock
from supplymart.models.scorecard import Scorecard, fit_scorecard
from supplymart.operators.cleaning import distinct_deliveries
from supplymart.operators.cold_chain import get_monitored_deliveries
from supplymart.operators.timeliness import is_late
from supplymart.workspace import checkpoint

# Delivery features available at planning time.
PLANNING_FEATURES = {
    "route": "route_id",
    "warehouse": "warehouse_id",
    "vendor": "telematics_vendor",
    "planned_hour": "hour(planned_at)",
    "planned_weekday": "weekday(planned_at)",
    "planned_month": "month(planned_at)",
}
EXCURSION_FEATURES = {
    **PLANNING_FEATURES,
    "chilled_cargo": "has_chilled_item",
    "monitoring": "temp_monitoring",
    "hours_delayed": "width_bucket(delay_minutes, 60, 360, 5)",
}
# The label is derived from the listed MRP, so no feature depends on it, to avoid target leakage.
MATCH_FEATURES = {
    "price_gap": "width_bucket(price_gap_pct, -50, 30, 20)",
    "similarity": "floor(best_score * 20)",
    "candidates": "floor(log2(candidates))",
    "retailer": "retailer",
}


class ScoringResult(NamedTuple):
    """The held-out rows with their predicted probabilities, and the fitted model."""

    rows: DataFrame
    model: Scorecard


def late_deliveries(deliveries: DataFrame, cutoff_date: date) -> ScoringResult:
    """Train a lateness model on deliveries planned before ``cutoff_date`` and score those planned on or after it."""
    labelled = _with_planned_at(deliveries).filter("delay_minutes IS NOT NULL")
    feature_columns = ("route_id", "warehouse_id", "telematics_vendor", "planned_at")
    train_df, holdout_df = _split_by_planned_date(
        distinct_deliveries(labelled, *feature_columns, is_late().alias("is_late")),
        cutoff_date,
    )
    model = fit_scorecard(train_df, PLANNING_FEATURES, "is_late", "delivery_id")
    return ScoringResult(
        model.score(holdout_df, "late_probability").select(
            "delivery_id", "is_late", "late_probability"
        ),
        model,
    )


def excursions(
    deliveries: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    cutoff_date: date,
) -> ScoringResult:
    """Train an excursion model on deliveries planned before ``cutoff_date`` and score those planned on or after it.

    If ``chilled_cargo`` contributes little to the model, the excursion flag reflects something other than the cold chain.
    """
    feature_columns = ("route_id", "telematics_vendor", "planned_at", "delay_minutes")
    monitored = get_monitored_deliveries(
        _with_planned_at(deliveries), lines, products, warehouses, *feature_columns
    )
    labelled = monitored.withColumn(
        "had_excursion", expr("temperature_excursion_flag = 1")
    )
    train_df, holdout_df = _split_by_planned_date(labelled, cutoff_date)
    model = fit_scorecard(train_df, EXCURSION_FEATURES, "had_excursion", "delivery_id")
    scored = model.score(holdout_df, "excursion_probability")
    return ScoringResult(
        scored.select(
            "delivery_id", "has_chilled_item", "had_excursion", "excursion_probability"
        ),
        model,
    )


def predict_mrp_mismatches(price_gaps: DataFrame, held_out_city: str) -> ScoringResult:
    """Predict which ``price_gaps`` rows fail the MRP check, without using the listed MRP as a feature.

    Trains on listings outside ``held_out_city`` that have an MRP and scores the rest: that city's listings, where
    predictions can be validated, and listings without an MRP, where the prediction is the only signal.
    """
    output_columns = (
        "listing_id",
        "city",
        "last_seen",
        "matched_product_id",
        "is_mismatch",
    )
    labelled = price_gaps.withColumn(
        "is_mismatch", expr("nvl2(mrp_inr, mrp_mismatch_flag, NULL)")
    )
    labelled = checkpoint(
        labelled.select(
            *output_columns, "price_gap_pct", "best_score", "candidates", "retailer"
        )
    )
    is_training_row = col("is_mismatch").isNotNull() & ~col("city").eqNullSafe(
        held_out_city
    )
    model = fit_scorecard(
        labelled.filter(is_training_row),
        MATCH_FEATURES,
        "is_mismatch",
        "struct(city, listing_id)",
    )
    scored = model.score(labelled.filter(~is_training_row), "mismatch_probability")
    return ScoringResult(scored.select(*output_columns, "mismatch_probability"), model)


def _with_planned_at(deliveries: DataFrame) -> DataFrame:
    return deliveries.withColumn("planned_at", iso_clock("planned_arrival"))


def _split_by_planned_date(
    deliveries: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split into deliveries planned before and on or after ``cutoff_date``, dropping those with a null ``planned_at``."""
    checkpointed = checkpoint(deliveries)
    return checkpointed.filter(col("planned_at") < cutoff_date), checkpointed.filter(
        col("planned_at") >= cutoff_date
    )
