"""Jobs that update a stored table incrementally instead of rebuilding it.

A job splits its source into loads at the given ``cutoffs`` and applies them in order. Each load checkpoints the
source files it has processed, so a later run on the same mart picks up only new files, including those with
late-arriving data. Loads are idempotent and can be replayed at any time.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, trunc, when

from supplymart.operators import billing, current_state, fill_rate, price_history
from supplymart.operators.levels import union_all
from supplymart.operators.orders import filter_by_order_id_range
from supplymart.periods import AS_OF, ONE_DAY, last_seven_days
from supplymart.plans.inputs import Inputs
from supplymart.sources import key_ranges
from supplymart.sources.loads import IncrementalLoad, cut_into_loads
from supplymart.sources.mart import Mart

ORDER_CUTOFFS = (date(2026, 6, 1), date(2026, 7, 1))
RESPONSE_CUTOFFS = (date(2025, 10, 1), date(2026, 4, 1))
OBSERVATION_CUTOFFS = (date(2026, 6, 17), date(2026, 6, 24))


def merge_responses(mart: Mart, responses: DataFrame) -> None:
    """Upsert invoices from new responses into ``current_invoices``; older records never overwrite newer ones."""
    changes = current_state.to_invoice_changes(billing.invoice_records(responses))
    key_ranges.upsert(
        mart.table("current_invoices"),
        "invoice_id",
        changes,
        current_state.combine_invoices,
    )


def merge_sightings(mart: Mart, listings: DataFrame) -> None:
    """Upsert crawled listings into ``current_listings``, keeping the latest observation and never deleting rows."""
    changes = current_state.to_listing_changes(listings)
    key_ranges.upsert(
        mart.table("current_listings"),
        "listing_id",
        changes,
        current_state.combine_listings,
    )


def incremental_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    cutoffs: Sequence[date] = ORDER_CUTOFFS,
) -> DataFrame:
    """Incrementally refresh the monthly fill rate per outlet, splitting loads on ``recorded_at``.

    A late-arriving order or line triggers a full recompute of its month partition. New outlet files invalidate
    all months, since they can change which orders are reportable.
    """
    inputs = Inputs(spark, data_dir)
    mart = Mart(spark, mart_dir)
    loads = cut_into_loads(cutoffs)
    table = mart.table("monthly_fill_rate")
    last_load = F.max(
        coalesce(*(when(load.covers("recorded_at"), load.number) for load in loads))
    )

    def recompute_partitions(load: IncrementalLoad, changed_keys: DataFrame) -> None:
        # List the source files after the stream does, so the batch reads include every file in this micro-batch.
        current_inputs = Inputs(spark, data_dir)
        months = _get_affected_months(
            current_inputs.orders.filter(load.covers("recorded_at")), changed_keys
        )
        loaded_orders = _get_loaded_orders_in_months(
            current_inputs,
            [other for other in loads if other == load or other.has_finished(table)],
            months,
        )
        lines = filter_by_order_id_range(current_inputs.lines, loaded_orders)
        monthly_fill_rate = fill_rate.by_outlet_and_month(
            lines, loaded_orders, current_inputs.outlets, last_load.alias("last_load")
        )
        table.replace_partitions(monthly_fill_rate, months)

    key_by_source = {
        "outlet_orders": "order_id",
        "order_lines": "order_id",
        "outlets": "outlet_id",
    }
    change_stream = union_all(
        inputs.stream(name).select(key) for name, key in key_by_source.items()
    )
    for load in loads:
        load.catch_up(table, change_stream, partial(recompute_partitions, load))
    return mart["monthly_fill_rate"]


def invoice_status_upsert(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    cutoffs: Sequence[date] = RESPONSE_CUTOFFS,
) -> DataFrame:
    """Upsert and return one current row per invoice; settled or corrected versions replace earlier ones."""
    mart = Mart(spark, mart_dir)
    responses = Inputs(spark, data_dir).stream("carrier_responses")
    table = mart.table("current_invoices")
    for load in cut_into_loads(cutoffs):
        load.catch_up(
            table,
            responses.filter(load.covers("fetched_at")),
            partial(merge_responses, mart),
        )
    return table.read().drop(
        "service_date", "first_arrival", "last_arrival", key_ranges.RANGE_COLUMN
    )


def listing_latest_upsert(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    cutoffs: Sequence[date] = OBSERVATION_CUTOFFS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Upsert and return the latest price per competitor listing, marked stale if not seen in the last seven days."""
    mart = Mart(spark, mart_dir)
    observations = Inputs(spark, data_dir).stream("competitor_listings")
    table = mart.table("current_listings")
    for load in cut_into_loads(cutoffs):
        load.catch_up(
            table,
            observations.filter(load.covers("last_seen")),
            partial(merge_sightings, mart),
        )
    return current_state.mark_stale(
        table.read().drop(key_ranges.RANGE_COLUMN), last_seven_days(as_of).first
    )


def price_history_merge(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Merge the current catalogue into the SCD Type 2 price history, effective the day after ``as_of``.

    The first run starts from the source history and later runs from the stored table. Closed and new versions
    are stored in a single write, so readers never see a partial update.
    """
    inputs = Inputs(spark, data_dir)
    mart = Mart(spark, mart_dir)
    mart.table("price_ledger").finish_stopped_write()
    is_first_run = "price_ledger" not in mart
    scd2_history = (
        price_history.to_scd2_history(inputs["product_price_history"])
        if is_first_run
        else mart["price_ledger"]
    )
    return mart.store(
        "price_ledger",
        price_history.merge_catalogue(scd2_history, inputs.products, as_of + ONE_DAY),
    )


def _get_affected_months(orders: DataFrame, changed_keys: DataFrame) -> list[date]:
    if changed_keys.filter("outlet_id IS NOT NULL").isEmpty():
        changed_order_ids = changed_keys.select("order_id").distinct()
        orders = filter_by_order_id_range(orders, changed_order_ids).join(
            changed_order_ids, "order_id", "left_semi"
        )
    return [
        row[0]
        for row in orders.select(trunc("order_date", "month"))
        .dropna()
        .distinct()
        .collect()
    ]


def _get_loaded_orders_in_months(
    inputs: Inputs, loads: Iterable[IncrementalLoad], months: list[date]
) -> DataFrame:
    in_months = (col("order_date") >= min(months, default=date.max)) & trunc(
        "order_date", "month"
    ).isin(months)
    return inputs.orders.filter(
        reduce(or_, (load.covers("recorded_at") for load in loads)) & in_months
    )
