"""Text cleaning expressions that, unlike ``trim``, treat tabs and non-breaking spaces as whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
)

from supplymart.functions.numbers import MONEY_TYPE

NUMBER_PATTERN = r"[0-9][0-9,]*+(?:\.[0-9]+)?"
DECIMAL_PATTERN = r"[0-9][0-9,]*+\.[0-9]+"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_replace(text, r"(?U)^\s+|\s(?<!\s\s)\s*+\z", "")


def squeeze(text: Column | str) -> Column:
    """Collapse consecutive Unicode whitespace into a single space and trim the result."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def first_amount(
    text: Column | str, number: str = NUMBER_PATTERN, after: str = ""
) -> Column:
    """Parse the first match of ``number`` that follows the regex ``after`` as a rupee amount, ignoring commas."""
    return replace(regexp_extract(text, f"{after}({number})", 1), lit(",")).try_cast(
        MONEY_TYPE
    )
