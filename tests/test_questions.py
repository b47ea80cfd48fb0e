"""Tests for parsing and answering natural-language questions. All questions are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql import Row

from supplymart import crosscheck
from supplymart.plans import builds, cold_chain, freight, questions, sales, service
from supplymart.plans.question_words import (
    MEASURES,
    UnsupportedQuestionError,
    parse_question,
)
from supplymart.streaming import jobs
from tests.support import run_sql

REGIONS = [
    Row(region_id=1, region_name="West"),
    Row(region_id=2, region_name="North East"),
]
FILL_RATE_SQL = "try_divide(100 * delivered_{0}, ordered_{0})"
RATE_CHANGES_SQL = """SELECT 100 * (rate - lag(rate) OVER (PARTITION BY region_id ORDER BY quarter)) AS move FROM (
    SELECT region_id, date_trunc('quarter', order_date) AS quarter, sum(delivered_eaches) / sum(ordered_eaches) AS rate
    FROM {} WHERE year(order_date) = 2026 GROUP BY ALL
) QUALIFY move IS NOT NULL ORDER BY 1"""


@pytest.mark.parametrize(
    ("question", "levels", "region_ids", "first_day", "highest_first", "count"),
    [
        (
            "why did fill rate drop in the West last week",
            ["region", "category", "week"],
            [1],
            date(2026, 6, 22),
            False,
            5,
        ),
        (
            "Which ten outlets had the lowest fill rate last month?",
            ["outlet"],
            [],
            date(2026, 6, 1),
            False,
            10,
        ),
        ("Which region has the lowest fill rate?", ["region"], [], None, False, 5),
        (
            "Best OTIF by region for the last complete quarter",
            ["region"],
            [],
            date(2026, 4, 1),
            True,
            5,
        ),
        ("OTIF in March 2026", [], [], date(2026, 3, 1), False, None),
        (
            "OTIF in the West and North-East in November",
            ["region"],
            [2, 1],
            date(2025, 11, 1),
            False,
            None,
        ),
        ("Which routes in the north east are late?", ["route"], [2], None, True, None),
        ("Which routes are least late?", ["route"], [], None, False, 5),
        ("What is the leading reason for returns?", ["reason"], [], None, True, 5),
        ("Excursions by month in 2025", ["month"], [], date(2025, 1, 1), True, None),
    ],
)
def test_parse_question(question, levels, region_ids, first_day, highest_first, count):
    parsed = parse_question(question, REGIONS)
    assert (parsed.levels, [region.region_id for region in parsed.regions]) == (
        levels,
        region_ids,
    )
    assert (
        parsed.period and parsed.period.first,
        parsed.highest_first,
        parsed.count,
    ) == (first_day, highest_first, count)


def test_parses_fill_rate_unit():
    metric_exprs = [
        parse_question(f"{unit} fill rate", REGIONS).measure.figure
        for unit in ("case", "unit", "")
    ]
    assert metric_exprs == [
        FILL_RATE_SQL.format("cases"),
        FILL_RATE_SQL.format("eaches"),
        FILL_RATE_SQL.format("eaches"),
    ]


@pytest.mark.parametrize(
    ("question", "reason"),
    [
        ("Who earns the most?", "ask about fill rate"),
        ("Which western routes are late?", "'western'"),
        ("Which routes are not late?", "'not'"),
        ("Which routes are over three hours late?", "'over three hours'"),
        ("Outlets with fill rate < 80%", "'< 80%'"),
        ("Returns caused by the cold chain", "'caused cold chain'"),
        ("Fill rate in the last 3 months", "'last 3'"),
        ("Freight cost per delivered pallet, by warehouse", "'delivered pallet'"),
        ("Freight per case in the West", "only for all regions"),
        ("Price gap in Mumbai and Delhi", "one city"),
        ("Price gap in Pune", "'pune'"),
        ("Why did fill rate drop last month?", "one week to the next"),
        ("Did OTIF fall?", "one named period"),
        ("Did OTIF fall by week last month?", "one named period"),
        ("Which regions had the smallest drop in OTIF last month?", "largest drops"),
        ("Freight by warehouse last quarter", "only for all regions and all history"),
        ("OTIF by category", "not kept by category"),
        ("Best and worst OTIF by route", "one end of a ranking"),
        ("Which classes drive returns, and which outlets?", "one question at a time"),
        ("Lowest OTIF?", "say what to rank"),
    ],
)
def test_rejects_unsupported_questions_and_qualifiers(question, reason):
    with pytest.raises(UnsupportedQuestionError, match=reason):
        parse_question(question, REGIONS)


def test_answers_match_standard_reports(full_mart, small):
    def query_values(job, sql_template):
        return [
            row[0]
            for row in run_sql(
                sql_template.format(f"({crosscheck.get_report_sql(job)})"), small
            )[1]
        ]

    ((region,),) = run_sql(
        "SELECT region_name FROM regions WHERE region_id = 1", small
    )[1]
    expected = {
        f"Why did fill rate fall in {region} last week?": query_values(
            service.fill_rate_change_by_category,
            "SELECT 100 * contribution FROM {} WHERE region_id = 1 AND week_start = '2026-06-22' ORDER BY 1 LIMIT 5",
        ),
        questions.DEFAULT_QUESTIONS[1]: query_values(
            service.worst_outlets_case_fill,
            "SELECT 100 * fill_rate_cases FROM {} ORDER BY 1",
        ),
        "Fill rate by warehouse": query_values(
            service.fill_rate_by_level,
            "SELECT 100 * fill_rate_eaches FROM {} WHERE level = 'warehouse' ORDER BY 1",
        ),
        "How is OTIF in each region?": query_values(
            service.otif_by_region,
            "SELECT 100 * otif_rate_60min_grace FROM {} ORDER BY 1",
        ),
        "Strict OTIF by region": query_values(
            service.otif_by_region, "SELECT 100 * otif_rate_strict FROM {} ORDER BY 1"
        ),
        "Which routes are chronically late?": query_values(
            service.route_lateness_ranking,
            "SELECT 100 * pct_late_over_2hr FROM {} WHERE over_bar ORDER BY 1 DESC",
        ),
        "Largest value of returns by class and reason": query_values(
            sales.returns_by_class_and_reason,
            "SELECT total_credit_note_value_inr::DOUBLE FROM {} ORDER BY 1 DESC LIMIT 5",
        ),
        "Excursions in March 2026": query_values(
            cold_chain.cold_chain_monthly_comparison,
            "SELECT chilled_per_100 FROM {} WHERE month = '2026-03'",
        ),
        "Which two warehouses have the lowest freight cost per unit?": query_values(
            builds.freight_mart_build,
            "SELECT freight_cost_per_delivered_each_inr FROM {} ORDER BY 1 LIMIT 2",
        ),
        "What is our total freight cost?": query_values(
            builds.freight_mart_build,
            "SELECT sum(total_freight_cost_inr)::DOUBLE FROM {}",
        ),
        "Freight cost per delivered case, by warehouse, for the last quarter.": query_values(
            freight.freight_per_case_by_quarter,
            "SELECT cost_per_case_inr c FROM {} WHERE quarter_start = '2026-04-01' AND c IS NOT NULL ORDER BY 1 DESC",
        ),
        "For the top twenty SKUs, how does our MRP compare with the lowest competitor price in Mumbai?": query_values(
            builds.price_gap_mart_build,
            "SELECT price_gap_pct FROM {} ORDER BY 1 NULLS LAST",
        ),
        "Which routes had the most late deliveries?": query_values(
            service.route_lateness_ranking,
            "SELECT count(*) FROM deliveries WHERE delay_minutes > 120 GROUP BY route_id ORDER BY 1 DESC LIMIT 5",
        ),
        "How many excursions were on chilled deliveries?": query_values(
            cold_chain.cold_chain_excursions,
            "SELECT excursion_count FROM {} WHERE has_chilled_item = 1",
        ),
        "Did the fill rate fall by region last quarter?": (
            rate_changes := query_values(
                jobs.stream_fill_rate_by_region, RATE_CHANGES_SQL
            )
        ),
        "Which regions had a drop in fill rate last quarter?": [
            change for change in rate_changes if change < 0
        ],
        "Which three routes had the largest rise in the number of late deliveries in June?": query_values(
            service.route_lateness_ranking,
            """SELECT sum(IF(month(order_date) = 6, 1, -1)) FROM deliveries JOIN outlet_orders USING (order_id)
            WHERE delay_minutes > 120 AND order_date >= '2026-05-01' GROUP BY route_id ORDER BY 1 DESC LIMIT 3""",
        ),
        "Which shops ordered discontinued products?": query_values(
            sales.discontinued_sku_orders, "SELECT order_count FROM {} ORDER BY 1 DESC"
        ),
    }
    answers = sorted(
        questions.answer(full_mart, list(expected)).collect(), key=lambda row: row.rank
    )
    for question, expected_values in expected.items():
        assert expected_values and [
            row.figure for row in answers if row.question == question
        ] == pytest.approx(expected_values), question
    assert all(row.figure == json.loads(row.numbers)["figure"] for row in answers)
    assert {row.view for row in answers} == {measure.view for measure in MEASURES}


@pytest.mark.parametrize(
    ("period", "before"),
    [
        ("last week", (date(2026, 6, 15), date(2026, 6, 21))),
        ("in March", (date(2026, 2, 1), date(2026, 2, 28))),
        ("in January", (date(2025, 12, 1), date(2025, 12, 31))),
        ("in 2026", (date(2025, 1, 1), date(2025, 12, 31))),
    ],
)
def test_change_baseline_is_previous_period(period, before):
    baseline = parse_question(f"Did OTIF improve {period}?", REGIONS).baseline
    assert (baseline.first, baseline.last) == before


def test_returns_answer_includes_leading_reason(full_mart, small):
    report_sql = crosscheck.get_report_sql(sales.returns_share_of_dispatch)
    expected = run_sql(
        f"SELECT category, leading_reason FROM ({report_sql}) ORDER BY credit_value_inr DESC LIMIT 5",
        small,
    )
    answers_df = questions.answer(
        full_mart,
        ["Which categories drive returns, and what is the leading reason code?"],
    )
    records = [json.loads(row.numbers) for row in answers_df.orderBy("rank").collect()]
    assert [
        (record.get("category"), record["leading"]) for record in records
    ] == expected[1]


def test_default_questions_are_answered_from_new_mart(spark, tiny):
    assert {
        row.question for row in questions.plain_language_question(spark, tiny).collect()
    } == set(questions.DEFAULT_QUESTIONS)
