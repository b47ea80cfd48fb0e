"""Parsing of product name, brand and pack size from retailer listings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    count,
    explode_outer,
    expr,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    try_element_at,
    upper,
    when,
)

from supplymart.functions.text import squeeze
from supplymart.operators.shuffles import keep_wide, skew_safe_join

# Promotional phrases that retailers add to product names. They are removed in this order, case-insensitively.
PROMO_PATTERNS = (
    r"\bPack of \d+\b",
    r"\bCombo\b",
    r"\(New\)",
    r"\|\s*Best Before \d+M",
    r"-\s*Family Pack",
)
# Supported pack size units. No unit conversion is applied.
PACK_UNITS = ("g", "ml", "kg", "l")

# Deduplication key: every matching step treats listings with the same values in these columns identically.
RAW_TITLE_KEY = ("title_raw", "pack_size_raw")

_PACK_SIZE_PATTERN = rf"(?<![0-9.])(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)\s*+(?:{'|'.join(PACK_UNITS)})(?![\p{{L}}\p{{N}}_])"


def clean_title(title: Column | str, phrases: Sequence[str] = PROMO_PATTERNS) -> Column:
    """Remove promotional phrases and extra whitespace from a title. Null becomes an empty string."""
    for phrase in phrases:
        title = regexp_replace(title, f"(?iU){phrase}", "")
    return coalesce(squeeze(title), lit(""))


def with_clean_title_and_pack(listings: DataFrame) -> DataFrame:
    """Add ``title_clean``, plus ``pack_value`` and ``pack_uom`` (null unless ``pack_size_raw`` starts with a size)."""
    return listings.withColumns(
        {
            "title_clean": clean_title("title_raw"),
            **_parse_pack_size(_extract_size_from_pack_field()),
        }
    )


def with_brand(titles: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``brand`` to distinct rows: the longest upper-cased catalogue brand that is a prefix of ``title_clean``.

    One title prefix is generated per distinct brand length and equi-joined to the brands, so the
    work per title does not grow with the number of brands.
    """
    brands = products.selectExpr(
        "upper(brand) AS _start", "length(upper(brand)) AS _brand_length"
    )
    prefixes = (
        titles.withColumn("_upper", upper("title_clean"))
        .withColumn(
            "_cut", explode_outer(brands.agg(collect_set("_brand_length")).scalar())
        )
        .withColumn("_start", expr("left(_upper, _cut)"))
    )
    # Aggregating the length instead of the text keeps this a hash aggregate.
    return (
        skew_safe_join(prefixes, brands.distinct(), "_start", "left")
        .groupBy(*titles.columns, "_upper")
        .agg(F.max("_brand_length").alias("_longest"))
        .select(*titles.columns, expr("left(_upper, _longest) AS brand"))
    )


def normalize_distinct_titles(listings: DataFrame, products: DataFrame) -> DataFrame:
    """Return the cleaned title, brand and pack size for each distinct ``RAW_TITLE_KEY``."""
    distinct_titles = keep_wide(
        listings.select(*RAW_TITLE_KEY).distinct(), RAW_TITLE_KEY
    )
    normalized = with_brand(with_clean_title_and_pack(distinct_titles), products)
    return normalized.select(
        *RAW_TITLE_KEY, "title_clean", "brand", "pack_value", "pack_uom"
    )


def recover_pack_sizes(listings: DataFrame) -> DataFrame:
    """Parse the pack size per ``RAW_TITLE_KEY`` from ``pack_size_raw``, falling back to the last size in the title."""
    size_in_title = try_element_at(
        regexp_extract_all("title_raw", lit(f"(?iU)({_PACK_SIZE_PATTERN})")), lit(-1)
    )
    return (
        listings.groupBy(*RAW_TITLE_KEY)
        .agg(count("*").alias("listing_rows"))
        .withColumns(
            {"_field": _extract_size_from_pack_field(), "_title": size_in_title}
        )
        .withColumns(_parse_pack_size(coalesce("_field", "_title")))
        .withColumn(
            "pack_source", expr("nvl2(_field, 'field', nvl2(_title, 'title', 'none'))")
        )
        .drop("_field", "_title")
    )


def _extract_size_from_pack_field() -> Column:
    return get(
        regexp_extract_all("pack_size_raw", lit(rf"(?iU)^\s*+({_PACK_SIZE_PATTERN})")),
        0,
    )


def _parse_pack_size(size: Column) -> dict[str, Column]:
    units = [
        when(size.rlike(rf"(?i)(?<![a-z]){unit}\z"), unit.upper())
        for unit in PACK_UNITS
    ]
    return {
        "pack_value": regexp_extract(size, "[0-9.]+", 0).try_cast("double"),
        "pack_uom": coalesce(*units),
    }
