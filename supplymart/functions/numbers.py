"""Expressions for sums, ratios and money. A null or zero divisor returns null, regardless of ANSI mode."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    lit,
    nullif,
    signum,
    try_divide,
)

MONEY_TYPE = "decimal(18,2)"
MONEY_SUM_TYPE = "decimal(28,2)"
RUPEES_PER_PAISA = Decimal("0.01")


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def sums(*col_names: str) -> list[Column]:
    """Sum each column and alias it to its original name, for rolling up partial aggregates."""
    return [expr(f"sum(`{name}`) AS `{name}`") for name in col_names]


def sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))


def sum_money(value: Column | str) -> Column:
    """Return the exact sum of rupee amounts, or null if every value is null."""
    return F.sum(value).cast(MONEY_SUM_TYPE)


def sum_money_or_zero(value: Column | str) -> Column:
    return sum_or_zero(value).cast(MONEY_SUM_TYPE)


def paise_to_rupees(paise: Column | str) -> Column:
    """Convert a numeric or string amount in paise to decimal rupees, or null if it cannot be parsed."""
    return (as_column(paise).try_cast("decimal(24,4)") * RUPEES_PER_PAISA).try_cast(
        MONEY_TYPE
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    return try_divide(as_column(numerator).cast("double"), denominator)


def percent(part: Column | str, whole: Column | str) -> Column:
    return ratio(as_column(part) * 100, whole)


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, decimals: int
) -> Column:
    """Divide a count or an amount by a count, with exact half-even rounding.

    Rounding a double, or a decimal already rounded by the division, can go the wrong way near a tie.
    Using the remainder of an integer division avoids this.
    """
    scaled = as_column(numerator).cast(MONEY_SUM_TYPE) * 10**decimals
    divisor = nullif(as_column(denominator), lit(0))
    quotient = call_function("div", F.abs(scaled), F.abs(divisor))
    midpoint_diff = 2 * (F.abs(scaled) % F.abs(divisor)) - F.abs(divisor)
    should_round_up = (midpoint_diff > 0) | ((midpoint_diff == 0) & (quotient % 2 == 1))
    sign = (signum(scaled) * signum(divisor)).cast("int")
    return (sign * (quotient + should_round_up.cast("int"))).cast(
        "decimal(19,0)"
    ) / 10**decimals
