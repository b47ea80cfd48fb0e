"""Parse a manager's natural-language question into a structured metric query.

Every token must match a measure, dimension, region, period, sort direction, limit or stop word. A question with an
unmatched token, or a qualifier that the measure does not support, is rejected so that a partial parse never answers
a different question from the one asked.
"""

import calendar
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Row

from supplymart.operators.details import TRACKED_CITIES
from supplymart.operators.timeliness import CHRONIC_LATE_SHARE, MIN_ROUTE_DELIVERIES
from supplymart.periods import (
    AS_OF,
    Period,
    last_complete_month,
    last_complete_quarter,
    last_complete_week,
)


class UnsupportedQuestionError(ValueError):
    """Raised when no metric view can answer the question exactly."""


class Dimension(NamedTuple):
    """A grouping dimension: the regex that matches it, its key columns and a SQL expression for its label."""

    cue: str
    columns: tuple[str, ...]
    name: str


@dataclass(frozen=True)
class Measure:
    """A metric: the regex that matches it, its formula over a view's summed ``totals`` and its answer template.

    Attributes:
        always_by: Dimensions that are always included in the grouping keys.
        if_missing: Fallback text for groups with a null metric. If unset, those groups are dropped.
        phrases: Measure-specific patterns mapped to row filters on the view. Any captured number is substituted
            into the filter. A pattern that only restates the metric's definition maps to None.
        bars: Patterns mapped to post-aggregation filters.
        judged: Dimensions mapped to minimum sample size filters.
        asides: Patterns mapped to a secondary dimension whose top value is reported with each result.
    """

    cue: str
    view: str
    totals: tuple[str, ...]
    figure: str
    sentence: str
    higher_is_worse: bool
    levels: tuple[str, ...]
    always_by: tuple[str, ...] = ()
    if_missing: str | None = None
    phrases: Mapping[str, str | None] = field(default_factory=dict)
    bars: Mapping[str, str] = field(default_factory=dict)
    judged: Mapping[str, str] = field(default_factory=dict)
    asides: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_dated(self) -> bool:
        return "week" in self.levels


class ParsedQuestion(NamedTuple):
    """The structured query parsed from a question.

    If ``count`` is None, all groups are returned. If ``baseline`` is set, the result is the change from that period.
    """

    measure: Measure
    levels: list[str]
    regions: list[Row]
    period: Period | None
    filters: list[str]
    bars: list[str]
    highest_first: bool
    count: int | None
    baseline: Period | None
    aside: str | None


DIMENSIONS = {
    "region": Dimension("regions?", ("region_id", "region_name"), "region_name"),
    "city": Dimension("city|cities", ("city",), "city"),
    "outlet": Dimension(
        "outlets?|shops?", ("outlet_id", "outlet_code"), "'outlet ' || outlet_code"
    ),
    "warehouse": Dimension(
        "warehouses?", ("warehouse_id",), "'warehouse ' || warehouse_id"
    ),
    "route": Dimension("routes?", ("route_id",), "'route ' || route_id"),
    "category": Dimension("(?:product )?categor(?:y|ies)", ("category",), "category"),
    "class": Dimension(
        "(?:abc )?class(?:es)?", ("abc_class",), "'class ' || abc_class"
    ),
    "reason": Dimension(
        "reasons?(?: codes?)?", ("return_reason_code",), "return_reason_code"
    ),
    "product": Dimension("products?|skus?", ("product_id", "sku_code"), "sku_code"),
    "quarter": Dimension(
        "quarters?|quarterly", ("quarter",), "'quarter from ' || quarter"
    ),
    "month": Dimension("months?|monthly", ("month",), "left(string(month), 7)"),
    "week": Dimension("weeks?|weekly", ("week",), "'week of ' || week"),
}
_LOCATION_AND_TIME_DIMENSIONS = (
    "region",
    "city",
    "outlet",
    "warehouse",
    "route",
    "quarter",
    "month",
    "week",
)
_OUTLET_FILTER_PHRASES = {
    "excluding (?:test and )?closed(?: and test)? outlets": "NOT is_closed",
    "excluding test outlets": None,
}
_FILL_RATE_TEMPLATE = "%.1f%% of the ordered {} were delivered, %,.0f of %,.0f"
_OTIF_PATTERN = r"(?:otif|on time(?: and)? in full)(?: rates?)?"
_HOW_MANY_PATTERN = "(?:(?<=most )|(?<=least )|(?<=fewest )|how many |number of )"
NUMBER_WORDS = {
    **{
        word: number
        for number, word in enumerate(
            "one two three four five six seven eight nine ten".split(), 1
        )
    },
    "twenty": 20,
    "fifty": 50,
}
_NUMBER_PATTERN = f"({'|'.join(NUMBER_WORDS)}|[1-9][0-9]{{0,2}})"

_RETURNS = Measure(
    "(?:value of )?(?:returns|credit notes)",
    "returns_detail",
    ("credit_inr", "credit_notes"),
    "credit_inr",
    "Rs %2$,.2f was credited for returns, in %3$,.0f notes",
    True,
    (
        "region",
        "city",
        "outlet",
        "category",
        "class",
        "reason",
        "quarter",
        "month",
        "week",
    ),
    asides={
        "(?:and|with) (?:what (?:is|was) )?(?:the|its|their) (?:leading|main) reason(?: code)?": "reason"
    },
)
_EXCURSIONS = Measure(
    "(?:temperature |cold chain )?excursions?(?: rates?)?",
    "excursion_detail",
    ("excursions", "chilled_deliveries"),
    "100 * excursions / chilled_deliveries",
    "%.2f excursions per hundred chilled deliveries, %,.0f in %,.0f",
    True,
    _LOCATION_AND_TIME_DIMENSIONS,
    phrases={"(?:per (?:hundred|100)|on) chilled deliveries": None},
)
_LATENESS = Measure(
    "(?:(?:more than|over) (?:two|2) hours )?late(?:ness| deliveries)?",
    "lateness_detail",
    ("late", "deliveries"),
    "100 * late / deliveries",
    "%.1f%% of deliveries were over two hours late, %,.0f of %,.0f",
    True,
    _LOCATION_AND_TIME_DIMENSIONS,
    bars={
        "on more than one delivery in ten|chronically": f"late > {CHRONIC_LATE_SHARE} * deliveries"
    },
    judged={"route": f"deliveries >= {MIN_ROUTE_DELIVERIES}"},
)
_PRICES = Measure(
    "mrp (?:compared? (?:with|to)|against|versus) (?:the )?(?:lowest )?(?:observed )?competitor prices?"
    "|(?:competitor )?price position",
    "price_detail",
    ("lowest_price_inr", "mrp_inr"),
    "try_divide(double(100 * (lowest_price_inr - mrp_inr)), mrp_inr)",
    "the lowest competitor price, Rs %2$,.2f, is %1$+.1f%% against our MRP of Rs %3$,.2f",
    False,
    ("product", "city"),
    always_by=("product", "city"),
    if_missing="no trusted competitor price can be set against an MRP",
    phrases={
        f"top {_NUMBER_PATTERN} (?:skus?|products?)(?: by value)?": "value_rank <= {}",
        **{city: f"city = '{city}'" for city in TRACKED_CITIES},
    },
)

# Order matters: the first measure whose pattern matches the question is used.
MEASURES = (
    Measure(
        r"why (?:did|has) (?:the |our )?(?:unit )?fill rate(?: changed?)?",
        "fill_rate_weekly_change",
        ("points", "region_points"),
        "points",
        "moved the fill rate by %2$+.2f points, out of %3$+.2f in all",
        False,
        ("region", "week", "category"),
        always_by=("region", "week", "category"),
    ),
    Measure(
        "case fill(?: rates?)?|fill rates? (?:in|by) cases?",
        "fill_detail",
        ("delivered_cases", "ordered_cases"),
        "try_divide(100 * delivered_cases, ordered_cases)",
        _FILL_RATE_TEMPLATE.format("cases"),
        False,
        _LOCATION_AND_TIME_DIMENSIONS,
        phrases=_OUTLET_FILTER_PHRASES,
    ),
    Measure(
        "(?:unit |eaches )?fill rates?(?: in (?:units|eaches))?",
        "fill_detail",
        ("delivered_eaches", "ordered_eaches"),
        "try_divide(100 * delivered_eaches, ordered_eaches)",
        _FILL_RATE_TEMPLATE.format("units"),
        False,
        _LOCATION_AND_TIME_DIMENSIONS,
        phrases=_OUTLET_FILTER_PHRASES,
    ),
    Measure(
        f"strict {_OTIF_PATTERN}",
        "otif_detail",
        ("strictly_on_time", "deliveries"),
        "100 * strictly_on_time / deliveries",
        "%.1f%% of deliveries were in full and on time to the minute, %,.0f of %,.0f",
        False,
        _LOCATION_AND_TIME_DIMENSIONS,
        phrases=_OUTLET_FILTER_PHRASES,
    ),
    Measure(
        _OTIF_PATTERN,
        "otif_detail",
        ("on_time", "deliveries"),
        "100 * on_time / deliveries",
        "%.1f%% of deliveries were in full and at most an hour late, %,.0f of %,.0f",
        False,
        _LOCATION_AND_TIME_DIMENSIONS,
        phrases=_OUTLET_FILTER_PHRASES,
    ),
    replace(
        _RETURNS,
        cue=_HOW_MANY_PATTERN + "(?:returns|credit notes)",
        figure="credit_notes",
    ),
    _RETURNS,
    replace(
        _EXCURSIONS,
        cue=_HOW_MANY_PATTERN
        + "(?:temperature |cold chain )?excursions(?! per (?:hundred|100))",
        figure="excursions",
        sentence="%2$,.0f excursions, in %3$,.0f chilled deliveries",
    ),
    _EXCURSIONS,
    replace(
        _LATENESS,
        cue=_HOW_MANY_PATTERN + "late deliveries",
        figure="late",
        sentence="%2$,.0f deliveries were over two hours late, of %3$,.0f",
        judged={},
    ),
    _LATENESS,
    Measure(
        "(?:billed )?freight(?: costs?)? per (?:delivered )?case",
        "freight_detail",
        ("freight_inr", "delivered_cases"),
        "try_divide(double(freight_inr), delivered_cases)",
        "freight was billed at Rs %.2f per delivered case, Rs %,.2f for %,.1f cases",
        True,
        ("warehouse", "quarter", "month", "week"),
    ),
    Measure(
        "(?:billed )?freight(?: costs?)? per (?:delivered )?(?:unit|each)",
        "freight_cost_real_by_warehouse",
        ("total_freight_cost_inr", "total_delivered_eaches"),
        "try_divide(double(total_freight_cost_inr), total_delivered_eaches)",
        "freight was billed at Rs %.2f per delivered unit, Rs %,.2f for %,.0f units",
        True,
        ("warehouse",),
    ),
    Measure(
        "(?:billed )?freight(?: costs?)?",
        "freight_cost_real_by_warehouse",
        ("total_freight_cost_inr", "invoice_count"),
        "total_freight_cost_inr",
        "Rs %2$,.2f of freight was billed, in %3$,.0f invoices",
        True,
        ("warehouse",),
    ),
    Measure(
        "(?:ordered|orders (?:of|for)) (?:a )?discontinued (?:skus?|products?)",
        "discontinued_orders",
        ("order_count", "line_value_inr"),
        "order_count",
        "%2$,.0f orders after it was discontinued, worth Rs %3$,.2f",
        True,
        ("outlet", "product"),
        always_by=("outlet", "product"),
        phrases={"after (?:its|their) discontinuation(?: dates?)?": None},
    ),
    _PRICES,
    replace(
        _PRICES,
        cue="(?:competitor )?price gaps?",
        figure=f"abs({_PRICES.figure})",
        sentence="the lowest competitor price, Rs %2$,.2f, is %1$.1f%% away from our MRP of Rs %3$,.2f",
        higher_is_worse=True,
    ),
)

# Patterns that select the sort direction of a ranking.
DIRECTIONS = {
    "highest|largest|biggest|leading|most": "high",
    "lowest|smallest|least|fewest": "low",
    "worst|drives?|drove": "worst",
    "best": "best",
}
# Patterns that request a period-over-period comparison.
TRENDS = {
    "rises?|risen|rose|increased?|(?:go|went) up": "high",
    "drops?|dropped|falls?|fallen|fell|declined?|decreased?|(?:go|went) down": "low",
    "worsen(?:ed)?|(?:get|got) worse": "worst",
    "improved?|improvement": "best",
    "changed?": None,
}
RECENT_PERIODS = {
    "week": last_complete_week,
    "month": last_complete_month,
    "quarter": last_complete_quarter,
}
MONTHS = "january february march april may june july august september october november december".split()
STOP_WORDS = """a across all an and are at by did do does during each for give had has have how in is list me of our
    overall per run show the total was we were what which with""".split()
DEFAULT_TOP_N = 5


def parse_question(
    question: str, regions: Sequence[Row], as_of: date = AS_OF
) -> ParsedQuestion:
    """Parse every token of ``question``, or raise ``UnsupportedQuestionError`` explaining what is unsupported."""
    tokens = _Words(question)
    measure = next((measure for measure in MEASURES if tokens.take(measure.cue)), None)
    if measure is None:
        tokens.refuse(
            "ask about fill rate, OTIF, lateness, excursions, returns, freight, prices or discontinued items"
        )
    secondary_level = next(
        (level for phrase, level in measure.asides.items() if tokens.take(phrase)), None
    )
    if tokens.take("and (?:what|which|how|why)"):
        tokens.refuse("ask one question at a time")
    phrase_matches = [
        (sql, match)
        for phrase, sql in measure.phrases.items()
        for match in tokens.take(phrase)
    ]
    filters = [
        sql.format(*map(_parse_number, match.groups()))
        for sql, match in phrase_matches
        if sql
    ]
    having_filters = [
        sql for phrase, sql in measure.bars.items() if tokens.take(phrase)
    ]
    longest_first = sorted(regions, key=lambda region: -len(region.region_name))
    matched_regions = [
        region
        for region in longest_first
        if tokens.take(re.escape(_normalize_text(region.region_name)) + "(?: region)?")
    ]
    periods = list(_parse_periods(tokens, as_of))
    dimension_pattern = "|".join(dimension.cue for dimension in DIMENSIONS.values())
    limit_matches = tokens.take(
        rf"{_NUMBER_PATTERN}(?= (?:(?:worst|best) )?(?!quarter|month|week)(?:{dimension_pattern})\b)"
    )
    directions, trends = (
        {direction for pattern, direction in patterns.items() if tokens.take(pattern)}
        for patterns in (DIRECTIONS, TRENDS)
    )
    levels = [
        name
        for name, dimension in DIMENSIONS.items()
        if tokens.take(dimension.cue) or name in measure.always_by
    ]
    asks_which = bool(tokens.take("which"))
    tokens.take("|".join(STOP_WORDS))

    if "week" in measure.always_by:
        # This metric is already a week-over-week change, so a word like "drop" only sets the sort direction.
        directions, trends = directions | trends - {None}, set()
        periods = periods or [last_complete_week(as_of)]
        if periods[0].days > 7:
            tokens.refuse(
                "the causes of a change are kept only from one week to the next"
            )
    descending_directions = {"high", "worst" if measure.higher_is_worse else "best"}
    descending_flags = {
        direction in descending_directions
        for direction in (trends - {None} if trends else directions)
    }
    if tokens.left:
        tokens.refuse(
            f"the metric views cannot honour the words {' '.join(tokens.left)!r}"
        )
    if unsupported_levels := [name for name in levels if name not in measure.levels]:
        tokens.refuse(f"this figure is not kept by {unsupported_levels[0]}")
    if (
        matched_regions
        and "region" not in measure.levels
        or periods
        and not measure.is_dated
    ):
        tokens.refuse(
            "this figure is kept only for all regions"
            + ("" if measure.is_dated else " and all history")
        )
    if (
        len(periods) > 1
        or len(descending_flags) > 1
        or len(limit_matches) > 1
        or len({sql.split()[0] for sql in filters}) < len(filters)
    ):
        tokens.refuse(
            "ask about one period, one city and one end of a ranking at a time"
        )
    if directions and not levels:
        tokens.refuse(f"say what to rank: {', '.join(measure.levels)}")
    if trends and (
        not periods
        or {"quarter", "month", "week"} & set(levels)
        or having_filters
        or secondary_level
    ):
        tokens.refuse(
            "a change is told only for one named period as a whole, against the period before"
        )
    if (
        trends
        and (directions or limit_matches)
        and (not descending_flags or directions - {"high"})
    ):
        tokens.refuse(
            "changes can be ranked only as the largest drops or the largest rises"
        )

    if len(matched_regions) > 1 and "region" not in levels:
        levels.insert(0, "region")
    highest_first = next(iter(descending_flags), measure.higher_is_worse)
    if trends and descending_flags and (asks_which or directions):
        having_filters.append(
            "round(figure, 7) > 0" if highest_first else "round(figure, 7) < 0"
        )
    having_filters += [sql for level, sql in measure.judged.items() if level in levels]
    limit = (
        _parse_number(limit_matches[0][1])
        if limit_matches
        else DEFAULT_TOP_N if directions else None
    )
    period = next(iter(periods), None)
    baseline = periods[0].before() if trends else None
    return ParsedQuestion(
        measure,
        levels,
        matched_regions,
        period,
        filters,
        having_filters,
        highest_first,
        limit,
        baseline,
        secondary_level,
    )


class _Words:
    """Tracks the tokens of a question that the parser has not yet consumed."""

    def __init__(self, question: str) -> None:
        self._question = question
        self._text = _normalize_text(question)

    @property
    def left(self) -> list[str]:
        return self._text.replace("|", " ").split()

    def take(self, pattern: str) -> list[re.Match]:
        whole_word_regex = re.compile(rf"(?<!\S)(?:{pattern})(?!\S)")
        matches = list(whole_word_regex.finditer(self._text))
        self._text = whole_word_regex.sub("|", self._text)
        return matches

    def refuse(self, reason: str) -> None:
        raise UnsupportedQuestionError(f"Cannot answer {self._question!r}: {reason}")


def _parse_number(word: str) -> int:
    return int(NUMBER_WORDS.get(word, word))


def _normalize_text(text: str) -> str:
    return " ".join(re.sub(r"[-.,;:!?\"'()|]", " ", text.casefold()).split())


def _parse_periods(tokens: _Words, as_of: date) -> Iterator[Period]:
    for match in tokens.take(rf"last (?:complete |full )?({'|'.join(RECENT_PERIODS)})"):
        yield RECENT_PERIODS[match[1]](as_of)
    for match in tokens.take(rf"({'|'.join(MONTHS)})(?: (20[0-9][0-9]))?"):
        month = MONTHS.index(match[1]) + 1
        year = int(match[2] or as_of.year - (month > as_of.month))
        yield Period(
            date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
        )
    for match in tokens.take("(?:in|for|during) (20[0-9][0-9])"):
        yield Period(date(int(match[1]), 1, 1), date(int(match[1]), 12, 31))
