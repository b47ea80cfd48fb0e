"""Train and score models on a source folder, holding out the latest period or one city for testing."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from supplymart.models import demand, risks
from supplymart.periods import AS_OF, ONE_DAY, last_complete_quarter, last_complete_week
from supplymart.plans.inputs import Inputs

log = logging.getLogger(__name__)


def late_delivery_model(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Predict the probability that a delivery is over two hours late.

    Scores deliveries from the last complete quarter onward, using a model trained on earlier deliveries.
    """
    score_from = last_complete_quarter(as_of).first
    return _report_scores(
        "lateness",
        risks.late_deliveries(Inputs(spark, data_dir).deliveries, score_from),
    )


def excursion_risk_model(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Predict the probability that a delivery is flagged for a temperature excursion.

    Scores deliveries from the last complete quarter onward, using a model trained on earlier deliveries.
    """
    return _report_scores("excursions", _score_excursions(spark, data_dir, as_of))


def excursion_risk_factors(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the excursion model's feature contributions, to assess whether chilled cargo predicts the flag."""
    return _score_excursions(spark, data_dir, as_of).model.summary()


def match_confidence_model(
    spark: SparkSession, data_dir: str, held_out_city: str = "chennai"
) -> DataFrame:
    """Predict mismatch probability for listings without a listed retail price (MRP) and for one held-out city."""
    return _report_scores(
        "wrong matches",
        risks.predict_mrp_mismatches(Inputs(spark, data_dir).price_gaps, held_out_city),
    )


def category_demand_forecast(
    spark: SparkSession, data_dir: str, first_week: date | None = None
) -> DataFrame:
    """Forecast four weeks of ordered units per category, starting on ``first_week`` (a Monday).

    Defaults to the last four complete weeks, so the forecast can be backtested against actuals.
    """
    inputs = Inputs(spark, data_dir)
    first_week = (
        first_week
        or last_complete_week().first - 7 * (demand.HORIZON_WEEKS - 1) * ONE_DAY
    )
    return demand.forecast_by_category(
        inputs.lines, inputs.orders, inputs.products, first_week
    )


def _score_excursions(
    spark: SparkSession, data_dir: str, as_of: date
) -> risks.ScoringResult:
    inputs = Inputs(spark, data_dir)
    score_from = last_complete_quarter(as_of).first
    return risks.excursions(
        inputs.deliveries,
        inputs["order_lines"],
        inputs.products,
        inputs["warehouses"],
        score_from,
    )


def _report_scores(target_name: str, result: risks.ScoringResult) -> DataFrame:
    ranked_features = sorted(
        result.model.contributions.items(), key=lambda item: -item[1]
    )
    log.info(
        "Contributions to %s, in log-odds: %s",
        target_name,
        ", ".join(
            f"{feature} {contribution:.3f}" for feature, contribution in ranked_features
        ),
    )
    return result.rows
