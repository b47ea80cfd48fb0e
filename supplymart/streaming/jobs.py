"""Streaming jobs. Each returns its output table once the query terminates.

Results are independent of arrival order, batch boundaries and restarts. Pass the same ``mart_dir`` to resume an
earlier run; if omitted, the job starts from scratch in a new directory under ``spark.checkpoint.dir``. Files of the
static tables joined to a stream are listed at startup, so restart the stream to pick up new data in them.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from supplymart.functions.times import with_month
from supplymart.operators import billing, cleaning, cold_chain, fill_rate
from supplymart.operators.current_state import (
    LISTING_KEY,
    make_additive_merge,
    make_upsert_merge,
)
from supplymart.operators.orders import eaches_by_order, filter_by_order_batch
from supplymart.operators.shuffles import skew_safe_join
from supplymart.periods import AS_OF, history
from supplymart.plans.inputs import Inputs
from supplymart.sources.folder import SourceFolder
from supplymart.sources.mart import Mart
from supplymart.sources.stored import StoredTable
from supplymart.streaming import state
from supplymart.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    append_to_mart,
    apply_batches_to_mart,
    upsert_to_mart,
)
from supplymart.workspace import checkpoint

INVOICE_VERSION_COLUMNS = (
    "invoice_id",
    "invoice_date",
    "carrier_id",
    "warehouse_code",
    "status",
    "amount_inr",
)


def stream_invoice_landing(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    as_of: date = AS_OF,
) -> DataFrame:
    """Append each distinct invoice version exactly once, no matter how often or how late its page is redelivered."""
    invoices = billing.build_invoice_fact(
        _read_source_stream(spark, data_dir, "carrier_responses", pace), history(as_of)
    )
    versions = state.deduplicate_by_key(
        invoices.filter("invoice_id IS NOT NULL").select(*INVOICE_VERSION_COLUMNS),
        INVOICE_VERSION_COLUMNS,
    )
    stored_df = append_to_mart(
        with_month(versions, "invoice_date"),
        Mart(spark, mart_dir),
        "invoice_versions",
        pace,
    )
    return stored_df.drop("month")


def stream_fill_rate_by_region(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update the daily fill rate per region as order lines arrive. An order must arrive before its lines."""
    static_inputs = Inputs(spark, data_dir)
    mart = Mart(spark, mart_dir)
    lines = cleaning.quantities_to_eaches(
        _read_source_stream(spark, data_dir, "order_lines", pace)
    )

    def upsert_batch_totals(
        table: StoredTable, batch_df: DataFrame, batch_id: int
    ) -> None:
        per_order = checkpoint(eaches_by_order(batch_df))
        totals = fill_rate.by_day_and_region(
            per_order,
            filter_by_order_batch(static_inputs.orders, per_order),
            static_inputs.outlets,
        )
        changes = with_month(totals, "order_date").withColumn(
            "batch", lit(batch_id).cast("bigint")
        )
        table.upsert(changes, make_additive_merge(["order_date", "region_id", "month"]))

    stored_df = apply_batches_to_mart(
        lines, mart, "daily_fill_rate", pace, upsert_batch_totals
    )
    return stored_df.drop("month", "batch").select("*", fill_rate.eaches_rate())


def stream_route_lateness(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain weekly lateness and OTIF per route. Late data counts in its planned week; duplicates are ignored."""
    weekly_metrics = with_month(
        state.route_weeks(_read_source_stream(spark, data_dir, "deliveries", pace)),
        "week_start",
    )
    merge_fn = make_upsert_merge(["route_id", "week_start"])
    return upsert_to_mart(
        weekly_metrics, Mart(spark, mart_dir), "route_weeks", pace, merge_fn
    ).drop("month")


def stream_cold_chain_alerts(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Emit one alert per temperature excursion on a delivery with chilled goods, including the value at risk."""
    static_inputs = Inputs(spark, data_dir)
    mart = Mart(spark, mart_dir)
    excursions = cold_chain.get_excursion_deliveries(
        _read_source_stream(spark, data_dir, "deliveries", pace)
    )

    def write_batch_alerts(
        table: StoredTable, batch_df: DataFrame, batch_id: int
    ) -> None:
        deliveries = checkpoint(batch_df)
        alerts = skew_safe_join(
            deliveries,
            cold_chain.value_at_risk(
                filter_by_order_batch(static_inputs.lines, deliveries),
                static_inputs.products,
            ),
            "order_id",
        )
        table.replace_partitions(
            alerts.withColumn("batch", lit(batch_id).cast("bigint")), [batch_id]
        )

    deduplicated = state.deduplicate_by_key(excursions, ["delivery_id"])
    return apply_batches_to_mart(
        deduplicated, mart, "cold_chain_alerts", pace, write_batch_alerts
    ).drop("batch")


def stream_undelivered_orders(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    now: datetime | None = None,
) -> DataFrame:
    """Combine the order and delivery streams and report orders not delivered within four days.

    By default, every order still pending at the end of the input is reported. If ``now`` (local time) is given,
    orders whose deadline has not yet passed are excluded.
    """
    orders, deliveries = (
        _read_source_stream(spark, data_dir, table, pace)
        for table in ("outlet_orders", "deliveries")
    )
    order_service = with_month(state.track_order_service(orders, deliveries), "due_at")
    merge_fn = make_upsert_merge(["order_id"], keep="(served_at <= due_at) IS NOT TRUE")
    stored_df = upsert_to_mart(
        order_service, Mart(spark, mart_dir), "unserved_orders", pace, merge_fn
    )
    undelivered = stored_df.drop("month", "served_at")
    return (
        undelivered
        if now is None
        else undelivered.filter(
            col("due_at") < lit(now.isoformat()).cast("timestamp_ntz")
        )
    )


def stream_competitor_price_changes(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Detect price increases and decreases. Late observations are ordered by date and correct the adjacent changes."""
    price_changes = with_month(
        state.track_price_changes(
            _read_source_stream(spark, data_dir, "competitor_listings", pace)
        ),
        "changed_on",
    )
    merge_fn = make_upsert_merge(
        [*LISTING_KEY, "changed_on"], keep="old_price_inr <> new_price_inr"
    )
    return upsert_to_mart(
        price_changes, Mart(spark, mart_dir), "price_moves", pace, merge_fn
    ).drop("month")


def _read_source_stream(
    spark: SparkSession, data_dir: str, table: str, pace: Pace
) -> DataFrame:
    return SourceFolder(spark, data_dir).stream(table, pace.max_files_per_batch)
