"""Parse invoices and carriers from the landed responses of the carrier billing service.

The service is unreliable: pages can fail or arrive truncated or duplicated, and an invoice is resent when its
status or amount changes. A malformed page yields no records, a malformed field yields null, and
neither fails the job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, coalesce, count, expr, lit, max_by, struct

from supplymart.functions import times
from supplymart.functions.numbers import paise_to_rupees
from supplymart.operators.envelopes import (
    FIELD_MAP_TYPE,
    parse_envelopes,
    cast_record_fields,
)
from supplymart.operators.graphs import traverse_chains
from supplymart.operators.presentation import LIST_SEPARATOR
from supplymart.operators.shuffles import skew_safe_join, spread
from supplymart.periods import Period
from supplymart.workspace import checkpoint

# The envelope keys under which the service has sent its records, in order of precedence.
INVOICE_KEYS = ("invoices", "results", "data")
CARRIER_KEYS = ("carriers", "results", "data")

# Amounts are in paise. Dates are read as strings because a cast would accept a bare year as a date.
_FACT_FIELDS = """
    invoice_id string, carrier_id string, warehouse_code string, route_code string, invoice_date string,
    service_date string, status string, amount bigint, detention_charge bigint, created_at_utc string"""
INVOICE_RECORD = f"""struct<{_FACT_FIELDS},
    carrier_name string, currency string, fuel_surcharge_pct double, distance_km double, weight_kg double,
    temperature_controlled boolean
>"""
CARRIER_RECORD = """struct<
    carrier_id string, name string, mode string, reefer_capable boolean, sla_hours int, regions array<string>
>"""

INVOICE_FACT_COLUMNS = (
    "response_id",
    "position",
    "invoice_id",
    "carrier_id",
    "warehouse_code",
    "route_code",
    "invoice_date",
    "service_date",
    "status",
    "amount_inr",
    "detention_charge_inr",
    "created_at_ist",
)


def arrival_order() -> Column:
    """Return a sort key that orders records as the service sent them, earliest first."""
    return struct("fetched_at", "response_id", "position")


def parse_invoice_pages(
    responses: DataFrame, record_type: str = INVOICE_RECORD
) -> DataFrame:
    """Parse the ``body`` column, adding ``readable``, ``records``, ``fields`` and ``next_cursor``."""
    return parse_envelopes(responses, record_type, INVOICE_KEYS, ["next_cursor"])


def parse_invoice_responses(
    responses: DataFrame, record_type: str = INVOICE_RECORD
) -> DataFrame:
    """Filter to successful invoice responses and parse them."""
    successful_responses = responses.filter(
        "endpoint = 'freight_invoices' AND http_status = 200"
    )
    return parse_invoice_pages(spread(successful_responses, "response_id"), record_type)


def explode_invoice_records(
    pages: DataFrame, *page_columns: str, record_type: str = INVOICE_RECORD
) -> DataFrame:
    """Explode parsed pages into one typed row per record, adding rupee amounts, local time and a 1-based ``position``."""
    records = pages.selectExpr(*page_columns, "posexplode_outer(records)").filter(
        "pos IS NOT NULL"
    )
    utc_offset_minutes = coalesce(times.iso_offset_minutes("created_at_utc"), lit(0))
    typed_records = records.select(
        *page_columns,
        expr("pos + 1 AS position"),
        *cast_record_fields("col", record_type),
    )
    return typed_records.withColumns(
        {
            "invoice_date": times.parse_iso_date("invoice_date"),
            "service_date": times.parse_iso_date("service_date"),
            "amount_inr": paise_to_rupees("amount"),
            "detention_charge_inr": paise_to_rupees("detention_charge"),
            "created_at_ist": times.to_local_timestamp(
                times.iso_clock("created_at_utc"), utc_offset_minutes
            ),
        }
    )


def invoice_records(
    responses: DataFrame, record_type: str = INVOICE_RECORD
) -> DataFrame:
    """Return all landed invoice records, including duplicates."""
    return explode_invoice_records(
        parse_invoice_responses(responses, record_type),
        "response_id",
        "fetched_at",
        record_type=record_type,
    )


def build_invoice_fact(responses: DataFrame, period: Period) -> DataFrame:
    """Build the invoice fact table from records with a valid ``invoice_date`` within ``period``."""
    records = invoice_records(responses, f"struct<{_FACT_FIELDS}>")
    return records.filter(period.covers("invoice_date")).select(*INVOICE_FACT_COLUMNS)


def get_latest_invoices(records: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest record for each invoice id, so that a corrected invoice is counted once."""
    latest = max_by(struct(*columns), arrival_order()).alias("latest")
    return (
        records.filter("invoice_id IS NOT NULL")
        .groupBy("invoice_id")
        .agg(latest)
        .select("invoice_id", "latest.*")
    )


def carriers(responses: DataFrame) -> DataFrame:
    """Build the carrier dimension: the latest record for each carrier and the number of times it was listed."""
    successful_responses = responses.filter(
        "endpoint = 'carriers' AND http_status = 200"
    )
    regions = array_join("regions", LIST_SEPARATOR).alias("regions")
    attributes = struct("name", "mode", "reefer_capable", "sla_hours", regions)
    return (
        parse_envelopes(successful_responses, CARRIER_RECORD, CARRIER_KEYS, bare=True)
        .selectExpr(
            "fetched_at",
            "response_id",
            "posexplode_outer(records) AS (position, record)",
        )
        .select("*", *cast_record_fields("record", CARRIER_RECORD))
        .filter("carrier_id IS NOT NULL")
        .groupBy("carrier_id")
        .agg(
            max_by(attributes, arrival_order()).alias("latest"),
            count("*").alias("times_listed"),
        )
        .select("carrier_id", "latest.*", "times_listed")
    )


def profile_feed_fields(responses: DataFrame) -> DataFrame:
    """Profile each top-level envelope and record field: occurrences, null count, and first and last fetch times."""
    pages = parse_invoice_responses(responses, FIELD_MAP_TYPE)
    field_maps = pages.selectExpr(
        "fetched_at", "posexplode_outer(array_prepend(records, fields))"
    )
    fields = field_maps.selectExpr(
        "IF(pos = 0, 'envelope', 'record') AS level",
        "explode(col) AS (field, value)",
        "fetched_at",
    )
    return fields.groupBy("level", "field").agg(
        expr("count(*) AS occurrences"),
        expr("count_if(value IS NULL) AS null_values"),
        expr("min(fetched_at) AS first_fetched_at"),
        expr("max(fetched_at) AS last_fetched_at"),
    )


def validate_cursor_chains(responses: DataFrame) -> DataFrame:
    """Follow each pull's pagination cursors from its first page and classify it as complete, broken or a loop.

    If a page was landed more than once, the latest response is used. ``resume_cursor`` is where to resume a broken pull.
    """
    pages = checkpoint(
        parse_invoice_responses(responses, record_type="struct<invoice_id string>")
        .filter("readable")
        .groupBy("pull_id", "request_cursor")
        .agg(
            expr(
                "max(struct(response_id AS node, next_cursor, array_size(records) AS invoices)) AS last"
            )
        )
        .select("pull_id", "request_cursor", "last.*")
    )
    successors = pages.selectExpr(
        "pull_id", "request_cursor AS next_cursor", "node AS successor"
    )
    linked_pages = checkpoint(
        skew_safe_join(pages, successors, ["pull_id", "next_cursor"], "left")
    )
    reachable_nodes = traverse_chains(
        linked_pages.selectExpr(
            "*", "pull_id AS chain", "request_cursor IS NULL AS is_start"
        )
    )
    traversal_stats = (
        linked_pages.join(
            reachable_nodes.withColumn("reached", lit(True)), "node", "left"
        )
        .groupBy("pull_id")
        .agg(
            expr("count(reached) AS pages_reached"),
            expr("sum(IF(reached, invoices, 0)) AS invoices_reached"),
            expr("count_if(reached IS NULL) AS pages_unreached"),
            expr("bool_or(reached AND next_cursor IS NULL) AS ended"),
            expr(
                "max(IF(reached AND successor IS NULL, next_cursor, NULL)) AS resume_cursor"
            ),
        )
    )
    pulls = (
        responses.filter("endpoint = 'freight_invoices'").select("pull_id").distinct()
    )
    return pulls.join(traversal_stats, "pull_id", "left").selectExpr(
        "pull_id",
        """CASE WHEN ended THEN 'complete'
                WHEN pages_reached > 0 AND resume_cursor IS NULL THEN 'loop'
                ELSE 'broken' END AS outcome""",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("pages_reached", "invoices_reached", "pages_unreached")
        ),
        "resume_cursor",
    )
