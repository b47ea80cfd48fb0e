"""Output formatting for reports, and for exports to tools with limited data type support."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    bround,
    col,
    expr,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import ArrayType, TimestampNTZType, TimestampType

from supplymart.functions.numbers import rounded_ratio
from supplymart.functions.times import format_timestamp

LIST_SEPARATOR = ", "


class ExactRatio(NamedTuple):
    """A ratio defined by SQL expressions for its exact numerator and denominator, and the decimal places to display."""

    numerator: str
    denominator: str
    decimals: int


def in_region(df: DataFrame, region_id: int | None) -> DataFrame:
    """Filter to one region. Return ``df`` unchanged if ``region_id`` is None or there is no such column."""
    if region_id is None or "region_id" not in df.columns:
        return df
    return df.filter(col("region_id") == region_id)


def format_report(
    df: DataFrame,
    rate_cols: Sequence[str] = (),
    money_cols: Sequence[str] = (),
    labels: Mapping[str, str] | None = None,
    exact: Mapping[str, ExactRatio] | None = None,
) -> DataFrame:
    """Format ``rate_cols`` as percentages with one decimal place, round ``money_cols`` to two, and apply ``labels``.

    The ``exact`` ratios are computed without floating-point arithmetic. Rounding is half-even.
    """
    # Round rates before scaling, since floating-point error from scaling can change how an exact tie is rounded.
    percentages = {name: bround(bround(name, 3) * 100, 1) for name in rate_cols}
    amounts = {name: bround(name, 2) for name in money_cols}
    ratios = {
        name: rounded_ratio(expr(spec.numerator), expr(spec.denominator), spec.decimals)
        for name, spec in (exact or {}).items()
    }
    return df.withColumns(percentages | amounts | ratios).withColumnsRenamed(
        dict(labels or {})
    )


def unpivot_to_cells(df: DataFrame, key: str, labels: Mapping[str, str]) -> DataFrame:
    """Unpivot all columns except ``key`` into rows of ``field``, ``label``, and ``text_value`` or ``number_value``."""

    def build_cell(name: str, dtype: str) -> Column:
        label = labels.get(
            name, name.replace("_", " ").capitalize().replace(" inr", " (Rs)")
        )
        text, number = (
            (col(name), lit(None)) if dtype == "string" else (lit(None), col(name))
        )
        values = text.cast("string").alias("text_value"), number.cast("double").alias(
            "number_value"
        )
        return struct(lit(name).alias("field"), lit(label).alias("label"), *values)

    return df.select(
        key,
        inline(
            array(
                *(build_cell(name, dtype) for name, dtype in df.dtypes if name != key)
            )
        ),
    )


def flatten_for_export(df: DataFrame) -> DataFrame:
    """Convert timestamps to sortable strings (second precision) and arrays to delimited strings, preserving nulls."""
    string_cols = {}
    for field in df.schema:
        if isinstance(field.dataType, TimestampNTZType | TimestampType):
            string_cols[field.name] = format_timestamp(field.name)
        elif isinstance(field.dataType, ArrayType):
            string_cols[field.name] = array_join(
                col(field.name).cast("array<string>"), LIST_SEPARATOR
            )
    return df.withColumns(string_cols)
