"""Expressions that split a URL into origin and path for matching crawl rules."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace

_ORIGIN_PATTERN = r"^[^:/?#]+://[^/?#]*"


def site_of(url: Column | str) -> Column:
    """Return the URL's origin (scheme and host)."""
    return regexp_extract(url, _ORIGIN_PATTERN, 0)


def path_of(url: Column | str) -> Column:
    """Return everything after the origin, including the query string."""
    return regexp_replace(url, _ORIGIN_PATTERN, "")
