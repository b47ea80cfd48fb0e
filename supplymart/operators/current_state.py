"""Incremental merge logic for current-state tables.

For each table, ``to_..._changes`` maps incoming rows to the table's schema and ``combine_...`` merges stored rows and
changes into one row per key. These merges use min/max aggregates, so they are idempotent and independent of load order
and batch boundaries. Map-side aggregation also prevents hot keys from causing skew.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from supplymart.functions.numbers import sums
from supplymart.operators.billing import arrival_order
from supplymart.operators.shuffles import skew_safe_join

INVOICE_STATE_COLUMNS = (
    "carrier_id",
    "warehouse_code",
    "invoice_date",
    "service_date",
    "status",
    "amount_inr",
    "response_id",
)
LISTING_KEY = ("city", "listing_id")


def make_upsert_merge(
    keys: Sequence[str], keep: str = "true"
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a merge function that upserts on ``keys``, treating changes that fail the ``keep`` predicate as deletes."""

    def merge(stored: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = skew_safe_join(
            stored, changes.select(*keys), keys, "left_anti", nulls_match=True
        )
        return unchanged.unionByName(changes.filter(keep))

    return merge


def make_additive_merge(
    keys: Sequence[str],
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a merge function that sums totals by ``keys``, skipping changes with the stored row's ``batch``."""

    def merge(stored: DataFrame, changes: DataFrame) -> DataFrame:
        unapplied = skew_safe_join(
            changes,
            stored.select(*keys, "batch"),
            [*keys, "batch"],
            "left_anti",
            nulls_match=True,
        )
        totals = sums(*changes.drop(*keys, "batch").columns)
        return (
            stored.unionByName(unapplied)
            .groupBy(*keys)
            .agg(*totals, F.max("batch").alias("batch"))
        )

    return merge


def to_invoice_changes(records: DataFrame) -> DataFrame:
    """Convert records to change rows, treating each as both the first and the latest version of its invoice."""
    return records.filter("invoice_id IS NOT NULL").select(
        "invoice_id",
        *INVOICE_STATE_COLUMNS,
        col("status").alias("first_status"),
        arrival_order().alias("first_arrival"),
        arrival_order().alias("last_arrival"),
    )


def combine_invoices(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Keep each invoice's latest record in full, including nulls, plus the status and arrival of its first record."""
    first_and_last = (
        stored.unionByName(changes)
        .groupBy("invoice_id")
        .agg(
            F.max(struct("last_arrival", *INVOICE_STATE_COLUMNS)).alias("last"),
            F.min(struct("first_arrival", "first_status")).alias("first"),
        )
    )
    return first_and_last.select("*", "last.*", "first.*").select(changes.columns)


def to_listing_changes(listings: DataFrame) -> DataFrame:
    valid_listings = listings.filter("listing_id IS NOT NULL AND last_seen IS NOT NULL")
    first_seen = col("last_seen").alias("first_seen")
    return valid_listings.select(
        *LISTING_KEY, first_seen, "last_seen", "price_inr", "availability"
    )


def combine_listings(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Keep the latest offer per listing, breaking ties by price and then availability (ascending, nulls last)."""
    sort_key = "(-unix_date(last_seen), price_inr IS NULL, price_inr, availability IS NULL, availability)"
    current = (
        stored.unionByName(changes)
        .groupBy(*LISTING_KEY)
        .agg(
            expr("min(first_seen) AS first_seen"),
            expr("max(last_seen) AS last_seen"),
            expr(f"min({sort_key}) AS offer"),
        )
    )
    return current.select("*", "offer.price_inr", "offer.availability").select(
        changes.columns
    )


def mark_stale(listings: DataFrame, cutoff_date: date) -> DataFrame:
    return listings.withColumn("is_stale", col("last_seen") < cutoff_date)
