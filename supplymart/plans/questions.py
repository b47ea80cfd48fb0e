"""Answer natural-language questions using only the mart's published views.

Questions are matched against fixed vocabularies, so user text is never interpolated into SQL. Every answer includes
its scope and the aggregates it was computed from.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    min_by,
    nvl2,
    struct,
    to_json,
    trunc,
    when,
)

from supplymart.concurrency import run_concurrently
from supplymart.functions.numbers import sums, sum_or_zero
from supplymart.functions.times import week_start
from supplymart.operators.levels import union_all
from supplymart.operators.ranking import rank_all, rank_top_n
from supplymart.operators.shuffles import skew_safe_join
from supplymart.periods import AS_OF, Period
from supplymart.plans import builds, incremental, views
from supplymart.plans.inputs import Inputs
from supplymart.plans.question_words import (
    DIMENSIONS,
    ParsedQuestion,
    UnsupportedQuestionError,
    parse_question,
)
from supplymart.sources.mart import Mart

DEFAULT_QUESTIONS = (
    "Why did fill rate drop last week?",
    "Which five outlets had the lowest case fill rate last month, excluding closed and test outlets?",
    "What was OTIF by region for the last complete quarter?",
    "Which regions had a drop in OTIF last month?",
    "Which categories had the largest value of returns last month, and what was the leading reason?",
    "Temperature excursions per hundred chilled deliveries, by month",
    "What was freight per case at each warehouse last quarter?",
    "What is the price gap of our top 20 products in Mumbai?",
)


def plain_language_question(
    spark: SparkSession,
    data_dir: str,
    questions: Sequence[str] = DEFAULT_QUESTIONS,
    mart_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Answer managers' questions from the mart in ``mart_dir``, building a new mart if none is given."""
    inputs = Inputs(spark, data_dir)
    mart = Mart(spark, mart_dir)
    if not mart_dir:
        required_tables = _get_required_tables(
            _parse_questions(questions, inputs["regions"], as_of)
        )
        optional_builds = {
            builds.INVOICES_TABLE: lambda: builds.build_freight(inputs, mart, as_of),
            "current_invoices": lambda: incremental.merge_responses(
                mart, inputs["carrier_responses"]
            ),
            "competitor_price_gap": lambda: builds.price_gap_mart_build(
                spark, data_dir, mart.path
            ),
        }
        run_concurrently(
            spark,
            lambda: builds.build_core(inputs, mart),
            *map(optional_builds.get, required_tables & set(optional_builds)),
        )
    return answer(mart, questions, as_of)


def answer(mart: Mart, questions: Sequence[str], as_of: date = AS_OF) -> DataFrame:
    """Return ranked answers to each question, with the metric in ``figure`` and its aggregates in ``numbers``.

    For trend questions, ``figure`` is the change from the previous period.
    """
    parsed_questions = _parse_questions(
        questions, mart.read(["regions"])["regions"], as_of
    )
    for question, parsed in zip(questions, parsed_questions):
        if missing := sorted(
            name for name in _get_required_tables([parsed]) if name not in mart
        ):
            raise UnsupportedQuestionError(
                f"Cannot answer {question!r}: the mart lacks {', '.join(missing)}"
            )
    registered_views = views.register_views(
        mart.read(_get_required_tables(parsed_questions)),
        {parsed.measure.view for parsed in parsed_questions},
    )
    return union_all(
        _answer_question(registered_views[parsed.measure.view], question, parsed)
        for question, parsed in zip(questions, parsed_questions)
    )


def _get_required_tables(parsed_questions: Sequence[ParsedQuestion]) -> set[str]:
    return {
        name
        for parsed in parsed_questions
        for name in views.ALL_VIEWS[parsed.measure.view].tables
    }


def _parse_questions(
    questions: Sequence[str], regions_df: DataFrame, as_of: date
) -> list[ParsedQuestion]:
    region_rows = regions_df.select("region_id", "region_name").collect()
    return [parse_question(question, region_rows, as_of) for question in questions]


def _answer_question(
    view_df: DataFrame, question: str, parsed: ParsedQuestion
) -> DataFrame:
    measure = parsed.measure
    keys = _get_grouping_keys(parsed)
    metrics_df = _aggregate_measure(view_df, parsed, parsed.period)
    if parsed.baseline:
        baseline_df = _aggregate_measure(view_df, parsed, parsed.baseline).selectExpr(
            *keys, "figure AS before", "0 AS _all"
        )
        joined_df = skew_safe_join(
            metrics_df.selectExpr("*", "figure AS now", "0 AS _all"),
            baseline_df,
            [*keys, "_all"],
            nulls_match=True,
        )
        change_sentence = expr(
            "format_string('%s; a change of %+.2f from %.2f', sentence, now - before, before)"
        )
        metrics_df = joined_df.withColumns(
            {"figure": expr("now - before"), "sentence": change_sentence}
        ).drop("_all")
    metrics_df = metrics_df.filter(
        " AND ".join(
            ["true" if measure.if_missing else "figure IS NOT NULL", *parsed.bars]
        )
    )
    # Round before sorting, since floating-point sums vary slightly with the order of addition.
    rounded_metric = F.round("figure", 7)
    order_by = [
        (
            rounded_metric.desc()
            if parsed.highest_first
            else rounded_metric.asc_nulls_last()
        ),
        *keys,
    ]
    ranked_df = (
        rank_top_n(metrics_df, order_by, parsed.count)
        if parsed.count
        else rank_all(metrics_df, order_by)
    )
    labels = [_name(level) for level in parsed.levels]
    return ranked_df.select(
        lit(question).alias("question"),
        lit(_describe_scope(parsed)).alias("scope"),
        col("rank").cast("bigint"),
        concat_ws(": ", concat_ws(", ", *labels or [lit("In all")]), "sentence").alias(
            "answer"
        ),
        "figure",
        lit(measure.view).alias("view"),
        to_json(
            struct(*metrics_df.drop("sentence").columns), {"ignoreNullFields": "false"}
        ).alias("numbers"),
    )


def _aggregate_measure(
    view_df: DataFrame, parsed: ParsedQuestion, period: Period | None
) -> DataFrame:
    """Aggregate each group's totals for a period, adding the metric (``figure``) and answer text (``sentence``)."""
    measure = parsed.measure
    keys = _get_grouping_keys(parsed)
    scoped_df = _filter_to_scope(view_df, parsed, period)
    agg_exprs = sums(*measure.totals)
    if parsed.baseline and measure.figure in measure.totals:
        # Read both periods so that a group missing from one gets a total of 0 there. A rate would be undefined.
        scoped_df = _filter_to_scope(
            view_df, parsed, Period(parsed.baseline.first, parsed.period.last)
        )
        agg_exprs = [
            sum_or_zero(when(period.covers("day"), col(name))).alias(name)
            for name in measure.totals
        ]
    sentence = format_string(
        measure.sentence,
        "figure",
        *(col(name).cast("double") for name in measure.totals),
    )
    if parsed.aside:
        dimension = DIMENSIONS[parsed.aside]
        scoped_df = scoped_df.groupBy(*dict.fromkeys([*keys, *dimension.columns])).agg(
            *agg_exprs
        )
        sort_key = expr(
            f"({dimension.name} IS NULL, -coalesce({measure.figure}, 0), {dimension.name})"
        )
        agg_exprs = [*agg_exprs, min_by(_name(parsed.aside), sort_key).alias("leading")]
        sentence = concat(
            sentence, lit(f"; the leading {parsed.aside} was "), "leading"
        )
    metrics_df = (
        scoped_df.groupBy(*keys)
        .agg(*agg_exprs)
        .selectExpr("*", f"double({measure.figure}) AS figure")
    )
    return metrics_df.withColumn(
        "sentence", nvl2("figure", sentence, lit(measure.if_missing))
    )


def _get_grouping_keys(parsed: ParsedQuestion) -> list[str]:
    return [column for level in parsed.levels for column in DIMENSIONS[level].columns]


def _name(level: str) -> Column:
    return coalesce(expr(DIMENSIONS[level].name), lit(f"unknown {level}"))


def _filter_to_scope(
    view_df: DataFrame, parsed: ParsedQuestion, period: Period | None
) -> DataFrame:
    if period:
        view_df = view_df.filter(period.covers("day"))
    if parsed.regions:
        view_df = view_df.filter(
            col("region_id").isin([region.region_id for region in parsed.regions])
        )
    if parsed.filters:
        view_df = view_df.filter(" AND ".join(parsed.filters))
    calendar_columns = {
        "quarter": trunc("day", "quarter"),
        "month": trunc("day", "month"),
        "week": week_start("day"),
    }
    return view_df.withColumns(calendar_columns) if parsed.measure.is_dated else view_df


def _describe_scope(parsed: ParsedQuestion) -> str:
    region_label = (
        ", ".join(region.region_name for region in parsed.regions) or "all regions"
    )
    period_label = (
        f"{parsed.period.first} to {parsed.period.last}"
        if parsed.period
        else "all history"
    )
    if parsed.baseline:
        period_label += f" against {parsed.baseline.first} to {parsed.baseline.last}"
    return "; ".join([region_label, period_label, *parsed.filters, *parsed.bars])
