"""Strict date and timestamp parsing, independent of the session time zone.

The entire string must match the expected format. Malformed input and invalid dates return null.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    floor,
    lit,
    make_dt_interval,
    nullif,
    regexp_extract,
    rpad,
    substring_index,
    translate,
    trunc,
    try_to_timestamp,
    unix_seconds,
    when,
)

from supplymart.functions.numbers import as_column

LOCAL_OFFSET_MINUTES = 330

ISO_DATE = r"\d{4}-\d\d-\d\d"
_ISO_TIME = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_ISO_ZONE = r"Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?"
# Group 1 is the wall-clock timestamp and group 2 is the UTC offset. A date-only value has no offset.
_ISO_TIMESTAMP = rf"^({ISO_DATE}(?:{_ISO_TIME}|\z))({_ISO_ZONE})?\z"

_FIELD_PATTERNS = {"yyyy": r"\d{4}", "MMM": "[A-Za-z]{3}", "a": "[AaPp][Mm]"}


def parse_iso_date(text: Column | str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return regexp_extract(text, rf"^{ISO_DATE}\z", 0).try_cast("date")


def iso_clock(text: Column | str) -> Column:
    """Parse an ISO 8601 string as ``timestamp_ntz``, ignoring any UTC offset. Date-only values parse as midnight."""
    return regexp_extract(text, _ISO_TIMESTAMP, 1).try_cast("timestamp_ntz")


def iso_offset_minutes(text: Column | str) -> Column:
    """Return the offset of an ISO 8601 string in minutes east of UTC, or null if it has none."""
    offset = nullif(regexp_extract(text, _ISO_TIMESTAMP, 2), lit(""))
    signed_hhmm = rpad(translate(offset, "Z:", "+"), 5, "0").cast("int")
    return signed_hhmm - 40 * (signed_hhmm / 100).cast("int")


def to_local_timestamp(timestamp: Column, offset_minutes: Column) -> Column:
    """Convert a timestamp at the given UTC offset to the distributor's local time."""
    return timestamp + make_dt_interval(mins=LOCAL_OFFSET_MINUTES - offset_minutes)


def parse_formatted_timestamp(text: Column | str, pattern: str) -> Column:
    """Parse a string as ``timestamp_ntz`` using a Spark datetime ``pattern`` such as ``d/M/yyyy H:m``."""
    text = as_column(text)
    format_regex = re.sub(
        "[A-Za-z]+", lambda field: _FIELD_PATTERNS.get(field[0], r"\d\d?"), pattern
    )
    # Parse as UTC so that daylight-saving gaps in the session time zone cannot shift the value.
    instant = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    timestamp = expr("TIMESTAMP_NTZ '1970-01-01'") + make_dt_interval(
        secs=unix_seconds(instant)
    )
    return when(text.rlike(rf"^{format_regex}\z"), timestamp)


def parse_timestamp_by_source(
    text: str, source_col: str, patterns: Mapping[str, str]
) -> Column:
    """Parse ``text`` with the pattern for the source system in ``source_col``, defaulting to ISO 8601."""
    parsed = iso_clock(text)
    for system, pattern in patterns.items():
        parsed = when(
            col(source_col) == system, parse_formatted_timestamp(text, pattern)
        ).otherwise(parsed)
    return parsed


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as a sortable ``yyyy-MM-dd HH:mm:ss`` string."""
    return substring_index(as_column(timestamp).cast("string"), ".", 1)


def format_month(date_col: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return substring_index(as_column(date_col).cast("date").cast("string"), "-", 2)


def week_start(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(as_column(date_col).cast("date"), "week")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole minutes from ``start`` to ``end``, rounded towards negative infinity."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(20,6)")
    return floor(seconds / 60).cast("bigint")


def with_month(df: DataFrame, date_col: str, output_col: str = "month") -> DataFrame:
    """Add the partition column for mart tables: the first day of the month of a date or timestamp column."""
    return df.withColumn(output_col, expr(f"trunc(date({date_col}), 'month')"))
