"""Streaming transformations backed by Spark's state store. Each maps source streams to a stream of results."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    date_from_unix_date,
    expr,
)

from supplymart.functions.numbers import paise_to_rupees, percent
from supplymart.functions.times import iso_clock, week_start
from supplymart.operators.current_state import LISTING_KEY
from supplymart.operators.levels import union_all
from supplymart.operators.orders import exclude_cancelled_orders
from supplymart.operators.timeliness import is_late, is_otif

SERVED_STATUSES = ("DELIVERED", "PARTIAL")
SERVICE_DEADLINE_HOURS = 96


def route_weeks(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries and compute running metrics per route and planned week."""
    planned_week = week_start(iso_clock("planned_arrival")).alias("week_start")
    deliveries_with_week = deliveries.select(
        "delivery_id", "route_id", planned_week, "delivery_status", "delay_minutes"
    )
    return (
        deduplicate_by_key(
            deliveries_with_week.dropna(subset=["route_id", "week_start"]),
            ["delivery_id"],
        )
        .groupBy("route_id", "week_start")
        .agg(
            count("*").alias("deliveries"),
            count_if(is_late()).alias("late_over_2hr_count"),
            count_if(is_otif()).alias("otif_count"),
            F.max("delay_minutes").alias("max_delay_minutes"),
        )
    )


def track_order_service(
    orders: DataFrame,
    deliveries: DataFrame,
    deadline_hours: int = SERVICE_DEADLINE_HOURS,
) -> DataFrame:
    """Return each non-cancelled order with its ``due_at`` and earliest ``served_at``, regardless of arrival order."""
    deadlines = exclude_cancelled_orders(orders).selectExpr(
        "order_id",
        "outlet_id",
        "order_status",
        f"recorded_at + INTERVAL {deadline_hours:d} HOURS AS due_at",
    )
    served_deliveries = deliveries.filter(
        col("delivery_status").isin(*SERVED_STATUSES) & col("order_id").isNotNull()
    )
    events = union_all(
        [
            deadlines,
            served_deliveries.selectExpr("order_id", "recorded_at AS served_at"),
        ]
    )
    per_order = events.groupBy("order_id").agg(
        *(F.min(name).alias(name) for name in events.columns[1:])
    )
    return per_order.filter("due_at IS NOT NULL")


def track_price_changes(listings: DataFrame) -> DataFrame:
    """Emit the price change between consecutive observed days, re-emitting it when late data may have affected it.

    The state for a listing is its set of distinct (day, price) pairs. Only the lowest daily price in each Arrow batch
    reaches the state store, and duplicate pairs do not grow the state.
    """
    observations = listings.selectExpr(
        *LISTING_KEY, "unix_date(last_seen) AS day", "bigint(price_inr * 100) AS paise"
    )
    min_prices = preaggregate_batches(
        observations.dropna(), [*LISTING_KEY, "day"], {"paise": "min"}
    )
    batch_time = current_timestamp()
    price_histories = (
        min_prices.withColumn("batch_time", batch_time)
        .groupBy(*LISTING_KEY)
        .agg(
            expr("sort_array(collect_set(struct(day, paise))) AS prices"),
            expr("max(struct(batch_time, -day AS minus_day)) AS first_new"),
            expr("max(struct(batch_time, day)) AS last_new"),
        )
    )
    daily_min_sql = "filter(prices, (it, n) -> n = 0 OR it.day > prices[n - 1].day)"
    change_sql = "struct(it.day AS day, daily[n].day AS day_before, daily[n].paise AS old, it.paise AS new)"
    # Only changes that overlap this micro-batch's date range can be affected, so other months need no rewrite.
    # If the clock was set back, the state still holds an earlier batch's range, so all changes are emitted.
    overlaps_batch_range = expr(
        "day >= -first_new.minus_day AND day_before <= last_new.day"
    )
    price_changes = (
        price_histories.withColumn("daily", expr(daily_min_sql))
        .selectExpr(
            "*",
            f"inline(transform(slice(daily, 2, array_size(daily)), (it, n) -> {change_sql}))",
        )
        .filter(overlaps_batch_range | (col("last_new.batch_time") > batch_time))
    )
    return price_changes.select(
        *LISTING_KEY,
        date_from_unix_date("day").alias("changed_on"),
        date_from_unix_date("day_before").alias("previous_seen"),
        paise_to_rupees("old").alias("old_price_inr"),
        paise_to_rupees("new").alias("new_price_inr"),
        percent(expr("double(new - old)"), "old").alias("change_pct"),
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys`` over the lifetime of the stream. Rows with the same key must be identical."""
    return preaggregate_batches(df, df.columns, {}).dropDuplicates(list(keys))


def preaggregate_batches(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Compute the ``sum`` or ``min`` of ``measures`` per key within each Arrow batch, without a shuffle.

    Stateful streams have no adaptive skew handling, and their joins, ``dropDuplicates`` and keyed state have no
    map-side combine. This reduces a hot key to one row per batch before it reaches those operators.
    """
    keys, aggregations = list(keys), list(measures.items())
    projected_df = df.select(*keys, *measures)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aggregated = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate(aggregations)
            )
            yield from aggregated.rename_columns(batch.schema.names).to_batches()

    return projected_df.mapInArrow(aggregate_batches, projected_df.schema.toNullable())
