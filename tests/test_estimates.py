"""Test sketch estimates against exact results and evaluate models on held-out data."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, when

from supplymart.models import demand, risks
from supplymart.models.scorecard import fit_scorecard
from supplymart.plans import predictions, sales, service
from supplymart.plans.inputs import Inputs
from tests.support import assert_rows_equal, make_df, run_sql, collect_tuples

SCORING_START_DATE = date(2026, 4, 1)
FIRST_WEEK = date(2026, 6, 1)


def area_under_roc(scored_df, label_col: str, probability_col: str) -> float:
    scored_pdf = (
        scored_df.where(f"{label_col} IS NOT NULL")
        .select(label_col, probability_col)
        .toPandas()
    )
    ranks = scored_pdf[probability_col].rank()
    is_positive = scored_pdf[label_col]
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_delay_percentiles_are_within_rank_error(spark, medium):
    _, exact = run_sql(
        """SELECT CASE WHEN grouping(warehouse_id) = 0 THEN 'warehouse'
                       WHEN grouping(route_id) = 0 THEN 'route' ELSE 'network' END,
                  coalesce(warehouse_id, route_id), list_sort(list(delay_minutes))
           FROM deliveries WHERE delay_minutes IS NOT NULL GROUP BY GROUPING SETS ((), (warehouse_id), (route_id))""",
        medium,
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_tuples(service.approx_delay_percentiles(spark, medium))
    }
    assert len(estimates) == len(exact)
    for level, member, delays in exact:
        count, *percentiles = estimates[level, member]
        assert count == len(delays)
        for q, estimate in zip((0.5, 0.9, 0.99), percentiles):
            assert (
                estimate
                in delays[
                    max(math.floor((q - 0.005) * count), 1)
                    - 1 : math.ceil((q + 0.005) * count)
                ]
            )


def test_outlet_reach_is_close_to_exact_distinct_count(spark, medium):
    _, exact = run_sql(
        """SELECT product_id, coalesce(month, 'all'), count(*), count(DISTINCT outlet_id)
           FROM order_lines JOIN (SELECT *, strftime(order_date, '%Y-%m') AS month FROM outlet_orders) USING (order_id)
           WHERE product_id IS NOT NULL AND outlet_id IS NOT NULL AND month IS NOT NULL AND order_status <> 'CANCELLED'
           GROUP BY product_id, ROLLUP (month)""",
        medium,
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_tuples(sales.approx_outlet_reach(spark, medium))
    }
    assert len(estimates) == len(exact)
    for product, period, exact_lines, exact_outlets in exact:
        line_count, estimate = estimates[product, period]
        assert (
            line_count == exact_lines
            and estimate >= 1
            and abs(estimate - exact_outlets) <= max(2, 0.05 * exact_outlets)
        )


@pytest.mark.parametrize(
    ("job", "outcome", "probability", "least_area", "most_bias"),
    [
        (predictions.late_delivery_model, "is_late", "late_probability", 0.63, 0.08),
        (
            predictions.excursion_risk_model,
            "had_excursion",
            "excursion_probability",
            0.60,
            0.03,
        ),
        (
            predictions.match_confidence_model,
            "is_mismatch",
            "mismatch_probability",
            0.75,
            0.05,
        ),
    ],
)
def test_models_meet_auc_and_calibration_thresholds_on_holdout(
    spark, medium, job, outcome, probability, least_area, most_bias
):
    scored_df = job(spark, medium).checkpoint()
    assert area_under_roc(scored_df, outcome, probability) >= least_area
    assert scored_df.where(f"({probability} BETWEEN 0 AND 1) IS NOT TRUE").isEmpty()
    assert (
        abs(scored_df.selectExpr(f"avg({probability} - int({outcome}))").first()[0])
        <= most_bias
    )


@pytest.mark.parametrize("tables", ["small", "medium"])
def test_chilled_cargo_does_not_predict_excursion_flag(spark, request, tables):
    factors_df = predictions.excursion_risk_factors(
        spark, request.getfixturevalue(tables)
    )
    contributions = dict(collect_tuples(factors_df, "input", "contribution"))
    assert contributions["chilled_cargo"] < 0.02 and max(contributions.values()) > 0.2
    assert factors_df.where("coefficient < 0").isEmpty()


def test_late_probabilities_are_independent_of_holdout_labels_and_partitioning(
    spark, small
):
    deliveries_df = Inputs(spark, small).deliveries
    is_scored = col("planned_arrival") >= str(SCORING_START_DATE)
    altered_df = deliveries_df.withColumn(
        "delay_minutes", col("delay_minutes") + when(is_scored, 500).otherwise(0)
    )
    before_df, after_df = (
        risks.late_deliveries(df, SCORING_START_DATE).rows
        for df in (deliveries_df, altered_df.repartition(5))
    )
    assert collect_tuples(
        before_df, "delivery_id", "late_probability"
    ) == collect_tuples(after_df, "delivery_id", "late_probability")


def test_scorecard_identifies_predictive_feature(spark):
    train_df = spark.range(20_000).selectExpr(
        "id",
        "pmod(hash(id, 1), 4) AS cause",
        "pmod(hash(id, 2), 2000) AS noise",
        "pmod(hash(id, 3), 10) < 1 + 2 * cause AS outcome",
    )
    model = fit_scorecard(
        train_df,
        {"cause": "cause", "noise": "noise", "coin": "noise % 2", "constant": "1"},
        "outcome",
        "id",
    )
    summary = {
        name: (levels, contribution)
        for name, levels, contribution in collect_tuples(
            model.summary(), "input", "levels", "contribution"
        )
    }
    assert summary["cause"][0] == 4 and summary["cause"][1] > 1
    assert (
        summary["noise"][1] < 0.1
        and summary["coin"][1] < 0.01
        and summary["constant"][1] < 0.01
    )
    scored_df = model.score(
        make_df(spark, "cause int, noise int", [(3, None), (99, -1)]), "p"
    )
    assert [p for *_, p in collect_tuples(scored_df)] == pytest.approx(
        [0.7, 0.4], abs=0.03
    )


@pytest.mark.parametrize("history", [[], [(1, False), (2, False)]])
def test_scorecard_predicts_base_rate_for_empty_or_single_class_training_data(
    spark, history
):
    model = fit_scorecard(
        make_df(spark, "x int, outcome boolean", history), {"x": "x"}, "outcome", "x"
    )
    assert_rows_equal(
        model.score(make_df(spark, "x int", [(1,)]), "p"),
        [(1, 0.5 / (len(history) + 1))],
    )


def test_forecast_error_is_within_tolerance_of_baseline(spark, medium):
    _, expected = run_sql(
        """WITH daily AS (
               SELECT category, order_date,
                      ordered_qty * CASE qty_uom WHEN 'EACH' THEN 1 WHEN 'CASE' THEN case_pack_at_order END AS n
               FROM order_lines JOIN outlet_orders USING (order_id) JOIN products USING (product_id)
               WHERE order_status <> 'CANCELLED' AND category IS NOT NULL)
           SELECT category, monday, (sum(n) FILTER (order_date BETWEEN monday AND monday + 6))::BIGINT,
                  sum(n) FILTER (order_date BETWEEN DATE '2026-04-06' AND DATE '2026-05-31') / 8
           FROM (SELECT *, DATE '2026-06-01' + unnest([0, 7, 14, 21]) AS monday FROM daily) GROUP BY ALL""",
        medium,
    )
    forecast_df = predictions.category_demand_forecast(spark, medium)
    assert_rows_equal(forecast_df.drop("forecast_eaches"), expected)
    errors = forecast_df.selectExpr(
        *(
            f"sum(abs({method}_eaches - actual_eaches))"
            for method in ("forecast", "baseline")
        )
    ).first()
    assert errors[0] <= 1.3 * errors[1]


def test_forecast_has_no_future_data_leakage(spark, tiny):
    inputs = Inputs(spark, tiny)
    history_df = inputs.orders.where(col("order_date") < FIRST_WEEK)
    with_future_df, history_only_df, no_history_df = (
        demand.forecast_by_category(
            inputs.lines, orders_df, inputs.products, FIRST_WEEK
        ).drop("actual_eaches")
        for orders_df in (inputs.orders, history_df, history_df.limit(0))
    )
    assert_rows_equal(with_future_df, collect_tuples(history_only_df))
    assert set(collect_tuples(no_history_df, "baseline_eaches", "forecast_eaches")) == {
        (0.0, 0.0)
    }
