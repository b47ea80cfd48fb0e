"""The reporting calendar. Reports take an ``as_of`` date and derive their periods from it."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, quarter

HISTORY_START = date(2025, 1, 1)
AS_OF = date(2026, 6, 30)
FISCAL_YEAR_START_MONTH = 4

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of both ends."""

    first: date
    last: date

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    def before(self) -> "Period":
        """Return the preceding period of equal length: in months if this spans whole months, otherwise in days."""
        exclusive_end = self.last + ONE_DAY
        if (self.first.day, exclusive_end.day) != (1, 1):
            return Period(self.first - self.days * ONE_DAY, self.first - ONE_DAY)
        start_month_index, end_month_index = (
            12 * day.year + day.month - 1 for day in (self.first, exclusive_end)
        )
        year, month = divmod(2 * start_month_index - end_month_index, 12)
        return Period(date(year, month + 1, 1), self.first - ONE_DAY)

    def covers(self, date_col: str) -> Column:
        """Return a date range filter that supports predicate pushdown."""
        return col(date_col).between(self.first, self.last)


def history(as_of: date = AS_OF) -> Period:
    """Return the period from ``HISTORY_START`` through ``as_of``."""
    return Period(HISTORY_START, as_of)


def last_seven_days(as_of: date = AS_OF) -> Period:
    """Return the seven-day price-tracking period ending on ``as_of``."""
    return Period(as_of - 6 * ONE_DAY, as_of)


def last_complete_week(as_of: date = AS_OF) -> Period:
    """Return the latest Monday-to-Sunday week ending on or before ``as_of``."""
    return last_seven_days(as_of - as_of.isoweekday() % 7 * ONE_DAY)


def last_complete_month(as_of: date = AS_OF) -> Period:
    """Return the latest month ending on or before ``as_of``."""
    return _last_complete_period(as_of, months=1)


def last_complete_quarter(as_of: date = AS_OF) -> Period:
    """Return the latest quarter ending on or before ``as_of``."""
    return _last_complete_period(as_of, months=3)


def fiscal_columns(date_col: str) -> list[Column]:
    """Return ``fiscal_year`` and ``fiscal_quarter`` columns. A fiscal year is named for the year in which it ends."""
    shifted = add_months(date_col, (13 - FISCAL_YEAR_START_MONTH) % 12)
    return [
        F.year(shifted).alias("fiscal_year"),
        quarter(shifted).alias("fiscal_quarter"),
    ]


def _last_complete_period(as_of: date, months: int) -> Period:
    def get_period_start(day: date) -> date:
        return date(day.year, day.month - (day.month - 1) % months, 1)

    period_end = get_period_start(as_of + ONE_DAY) - ONE_DAY
    return Period(get_period_start(period_end), period_end)
