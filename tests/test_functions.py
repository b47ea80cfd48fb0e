import difflib
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from supplymart import periods
from supplymart.functions import times
from supplymart.functions.numbers import paise_to_rupees, rounded_ratio
from supplymart.functions.similarity import gestalt_similarity, trigrams
from supplymart.functions.text import first_amount, squeeze, strip
from supplymart.functions.urls import path_of, site_of
from tests.support import evaluate_on_texts, make_df, collect_tuples


def check(spark, expression, cases: dict) -> None:
    assert dict(zip(cases, evaluate_on_texts(spark, cases, expression))) == cases


def test_whitespace_includes_tabs_and_non_breaking_spaces(spark):
    check(
        spark,
        strip,
        {"\xa0 New  Delhi\t\n": "New  Delhi", " ": "", "a": "a", None: None},
    )
    check(spark, squeeze, {"\xa0 New  Delhi\t": "New Delhi"})


def test_first_amount_ignores_commas_and_rounds_half_up(spark):
    cases = {
        "Rs. 1,20,450.505 or 3": Decimal("120450.51"),
        "a, b 7.": Decimal(7),
        "none": None,
        "9" * 30: None,
    }
    check(spark, first_amount, cases)


def test_paise_to_rupees_preserves_precision(spark):
    check(
        spark,
        paise_to_rupees,
        {
            "900719925474099301": Decimal("9007199254740993.01"),
            "-5": Decimal("-0.05"),
            "x": None,
        },
    )


def test_iso_clock_preserves_local_time_and_rejects_invalid_input(spark):
    cases = {
        "2026-03-05": datetime(2026, 3, 5),
        "2026-03-05T09:05": datetime(2026, 3, 5, 9, 5),
        "2026-03-05 09:05:07.25+05:30": datetime(2026, 3, 5, 9, 5, 7, 250000),
        "2026-03-08T02:30:00Z": datetime(2026, 3, 8, 2, 30),
    }
    invalid = [
        "",
        "2026",
        "2026-02-30",
        "2026-03-05T25:00",
        "2026-03-05Z",
        " 2026-03-05",
        "2026-03-05\n",
        "now",
        None,
    ]
    check(spark, times.iso_clock, cases | dict.fromkeys(invalid))


def test_iso_offsets(spark):
    offsets = {
        "Z": 0,
        "+05:30": 330,
        "-0330": -210,
        "-00:45": -45,
        "+09": 540,
        "": None,
    }
    check(
        spark,
        times.iso_offset_minutes,
        {f"2026-03-05T09:05:00{zone}": minutes for zone, minutes in offsets.items()},
    )


def test_parse_formatted_timestamp_is_strict_and_ignores_dst(spark):
    day_first = {
        "5/3/2026 9:05": datetime(2026, 3, 5, 9, 5),
        "08/03/2026 02:30": datetime(2026, 3, 8, 2, 30),
    }
    invalid = [
        "31/02/2026 09:05",
        "5/3/26 9:05",
        "005/3/2026 9:05",
        "5/3/2026 24:00",
        "5/3/2026 9:05:00",
    ]
    check(
        spark,
        lambda text: times.parse_formatted_timestamp(text, "d/M/yyyy H:m"),
        day_first | dict.fromkeys(invalid),
    )
    twelve_hour = {
        "05-Mar-2026 12:15 AM": datetime(2026, 3, 5, 0, 15),
        "5-MAR-2026 12:5 pm": datetime(2026, 3, 5, 12, 5),
        "1-nov-2026 1:30 Am": datetime(2026, 11, 1, 1, 30),
    }
    invalid = [
        "05-March-2026 1:15 AM",
        "05-Mar-2026 13:15 PM",
        "05-Mar-2026 00:15 AM",
        "05-Mrz-2026 1:15 AM",
    ]
    check(
        spark,
        lambda text: times.parse_formatted_timestamp(text, "d-MMM-yyyy h:m a"),
        twelve_hour | dict.fromkeys(invalid),
    )


def test_format_timestamp_truncates_fractional_seconds(spark):
    cases = {
        "2026-03-08T02:30:59.999": "2026-03-08 02:30:59",
        "2026-01-02": "2026-01-02 00:00:00",
        None: None,
    }
    check(spark, lambda text: times.format_timestamp(times.iso_clock(text)), cases)


def test_minutes_between_rounds_down_and_ignores_dst(spark):
    start = times.iso_clock(lit("2026-03-08 01:30:00"))
    cases = {
        "2026-03-08 04:30:59": 180,
        "2026-03-08 01:29:59.5": -1,
        "2026-03-08 01:28:00": -2,
    }
    check(
        spark, lambda text: times.minutes_between(start, times.iso_clock(text)), cases
    )


def test_rounded_ratio_matches_exact_fractions(spark):
    rng = random.Random(1)
    pairs = [
        (
            Decimal(rng.randint(-(10**5), 10**5)) / 100,
            rng.choice([2, 4, 8, 40, -8, 7, 999]),
        )
        for _ in range(500)
    ]
    pairs += [
        (Decimal(10**13 + 1) / 100, 2 * 10**13),
        (Decimal(10**13) / 100, 2 * 10**13),
        (Decimal("5.35"), 2),
    ]
    df = make_df(
        spark, "n decimal(18,2), d bigint", [*pairs, (Decimal(1), 0), (None, 1)]
    )
    for n, d, result in df.select("n", "d", rounded_ratio("n", "d", 2)).collect():
        assert result == (round(Fraction(n) / d, 2) if n is not None and d else None)


def test_urls_split_into_origin_and_path(spark):
    url = "https://shop.example:8443/city/delhi/index.html?p=2"
    check(
        spark,
        site_of,
        {
            url: "https://shop.example:8443",
            "https://shop.example?q=/": "https://shop.example",
        },
    )
    check(
        spark, path_of, {url: "/city/delhi/index.html?p=2", "https://shop.example": ""}
    )


def test_gestalt_similarity_matches_difflib(spark):
    rng = random.Random(2)

    def make_string(max_length: int) -> str:
        return "".join(rng.choices("AB C😀", k=rng.randint(0, max_length)))

    pairs = [
        ("TIDE", "DIET"),
        ("DIET", "TIDE"),
        ("", ""),
        *((make_string(30), make_string(30)) for _ in range(1500)),
    ]
    pairs += [(make_string(3000), make_string(300)) for _ in range(5)]
    scored_df = make_df(spark, "a string, b string", pairs).withColumn(
        "s", gestalt_similarity(col("a"), col("b"))
    )
    for a, b, score in collect_tuples(scored_df):
        assert score == difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()


def test_trigrams_count_code_points(spark):
    check(
        spark,
        trigrams,
        {"AB": [], "AAAA": ["AAA"], "A😀 B\n": ["A😀 ", "😀 B", " B\n"]},
    )


@pytest.mark.parametrize(
    ("period_of", "as_of", "first", "last"),
    [
        (
            periods.last_complete_month,
            date(2026, 6, 30),
            date(2026, 6, 1),
            date(2026, 6, 30),
        ),
        (
            periods.last_complete_month,
            date(2026, 1, 30),
            date(2025, 12, 1),
            date(2025, 12, 31),
        ),
        (
            periods.last_complete_quarter,
            date(2026, 6, 30),
            date(2026, 4, 1),
            date(2026, 6, 30),
        ),
        (
            periods.last_complete_quarter,
            date(2026, 6, 29),
            date(2026, 1, 1),
            date(2026, 3, 31),
        ),
        (
            periods.last_complete_week,
            date(2026, 6, 28),
            date(2026, 6, 22),
            date(2026, 6, 28),
        ),
        (
            periods.last_complete_week,
            date(2026, 6, 27),
            date(2026, 6, 15),
            date(2026, 6, 21),
        ),
    ],
)
def test_complete_periods(period_of, as_of, first, last):
    assert period_of(as_of) == periods.Period(first, last)
