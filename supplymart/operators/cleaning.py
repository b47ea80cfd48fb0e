"""Row-level cleaning of the operational tables, preserving source columns and avoiding shuffles."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from supplymart.functions import times
from supplymart.functions.text import strip
from supplymart.functions.units import to_eaches

# Maps former and informal city names to the canonical name used in reports.
CITY_ALIASES = {"Bangalore": "Bengaluru", "New Delhi": "Delhi"}
TEST_OUTLET_PREFIX = "TST"

# Timestamp formats by ordering system and telematics vendor. Unlisted sources use ISO 8601.
ORDER_TIME_PATTERNS = {"ERP_WEB": "d/M/yyyy H:m", "SFA_MOBILE": "yyyy-M-d H:m:s"}
ARRIVAL_TIME_PATTERNS = {
    "TELEMATICS_A": "yyyy-M-d H:m:s",
    "TELEMATICS_B": "d-MMM-yyyy h:m a",
}


def has_test_code(prefix: str = TEST_OUTLET_PREFIX) -> Column:
    """Return whether ``outlet_code`` identifies a test account, or null if the code is null."""
    return col("outlet_code").startswith(prefix)


def normalize_city(
    outlets: DataFrame, aliases: Mapping[str, str] = CITY_ALIASES
) -> DataFrame:
    """Add ``city_clean``: the trimmed city name, with aliases replaced on an exact, case-sensitive match."""
    return outlets.withColumn("city_clean", strip("city")).replace(
        dict(aliases), subset="city_clean"
    )


def clean_outlets(
    outlets: DataFrame,
    aliases: Mapping[str, str] = CITY_ALIASES,
    test_prefix: str = TEST_OUTLET_PREFIX,
) -> DataFrame:
    """Build the outlet dimension: drop soft-deleted rows and add ``city_clean`` and ``is_test``, keeping duplicates."""
    return normalize_city(outlets.filter("is_deleted = 0"), aliases).withColumn(
        "is_test", has_test_code(test_prefix)
    )


def quantities_to_eaches(lines: DataFrame) -> DataFrame:
    """Add ``ordered_eaches``, ``allocated_eaches`` and ``delivered_eaches`` to order lines."""
    return lines.withColumns(
        {
            f"{stage}_eaches": to_eaches(f"{stage}_qty")
            for stage in ("ordered", "allocated", "delivered")
        }
    )


def parse_order_times(
    orders: DataFrame, patterns: Mapping[str, str] = ORDER_TIME_PATTERNS
) -> DataFrame:
    """Add ``created_at_parsed`` (no time zone conversion) and ``created_at_local``.

    The partner API timestamps orders in UTC while the other systems use local time, so only
    ``created_at_local`` can be compared across systems.
    """
    source_offset = times.iso_offset_minutes("created_at")
    offset = coalesce(source_offset, lit(times.LOCAL_OFFSET_MINUTES))
    parsed = orders.withColumn(
        "created_at_parsed",
        times.parse_timestamp_by_source("created_at", "source_system", patterns),
    )
    return parsed.withColumn(
        "created_at_local", times.to_local_timestamp(col("created_at_parsed"), offset)
    )


def parse_delivery_times(
    deliveries: DataFrame, patterns: Mapping[str, str] = ARRIVAL_TIME_PATTERNS
) -> DataFrame:
    """Add ``planned_arrival_parsed`` and ``actual_arrival_parsed``. Unparseable values become null."""
    return deliveries.withColumns(
        {
            "planned_arrival_parsed": times.iso_clock("planned_arrival"),
            "actual_arrival_parsed": times.parse_timestamp_by_source(
                "actual_arrival", "telematics_vendor", patterns
            ),
        }
    )


def normalize_return_sign(returns: DataFrame) -> DataFrame:
    """Add ``return_qty_abs``. The quantity's sign is a data entry artifact; credit values are left unchanged."""
    return returns.withColumn("return_qty_abs", F.abs("return_qty"))


def distinct_deliveries(deliveries: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``delivery_id`` and ``columns``, deduplicated to one row per delivery.

    Resent records are exact duplicates, so a ``distinct`` over only the required columns removes them,
    mostly before the shuffle.
    """
    return deliveries.select("delivery_id", *columns).distinct()
