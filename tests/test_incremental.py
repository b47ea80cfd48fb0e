"""Incremental loads and streams must produce the same table despite out-of-order data, replays or failures."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from supplymart.plans import incremental
from supplymart.plans.inputs import Inputs
from supplymart.sources.loads import cut_into_loads
from supplymart.sources.mart import Mart
from supplymart.streaming import jobs
from supplymart.streaming.runner import Pace
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    copy_sources,
    get_file_mtimes,
    land_file,
    collect_tuples,
)

STREAMED_TABLES = {
    jobs.stream_invoice_landing: ["carrier_responses"],
    jobs.stream_fill_rate_by_region: ["order_lines"],
    jobs.stream_route_lateness: ["deliveries"],
    jobs.stream_cold_chain_alerts: ["deliveries"],
    jobs.stream_undelivered_orders: ["outlet_orders", "deliveries"],
    jobs.stream_competitor_price_changes: ["competitor_listings"],
}
TABLES_WITH_REPLAYS = ("carrier_responses", "deliveries", "competitor_listings")


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_stream_tolerates_out_of_order_batches_replays_and_crash(
    spark, tiny, tmp_path, monkeypatch, job
):
    source_dir = copy_sources(tiny, tmp_path / "sources", skip=STREAMED_TABLES[job])
    mart_dir = str(tmp_path / "mart")
    single_file_trigger = Pace(max_files_per_batch=1)
    batches = {}
    for name in STREAMED_TABLES[job]:
        table = pq.read_table(f"{tiny}/{name}.parquet")
        shuffled_indices = random.Random(name).sample(range(len(table)), len(table))
        batches[name] = table.take(shuffled_indices[::2]), table.take(
            shuffled_indices[1::2]
        )
        land_file(source_dir, name, "first", batches[name][0])
    job(spark, source_dir, mart_dir, single_file_trigger)

    for name, (first, second) in batches.items():
        land_file(source_dir, name, "second", second)
        if name in TABLES_WITH_REPLAYS:
            land_file(source_dir, name, "resent", first)
    # Delete the last commit marker to simulate a crash between the sink write and the checkpoint commit.
    for marker in (tmp_path / "mart" / "_streams").glob("*/commits/*"):
        marker.unlink()
    assert_matches_sql(job(spark, source_dir, mart_dir, single_file_trigger), job, tiny)


def test_small_batch_rewrites_only_affected_month_partition(spark, tiny, tmp_path):
    source_dir = copy_sources(tiny, tmp_path / "sources")
    mart_dir = tmp_path / "mart"
    jobs.stream_route_lateness(spark, source_dir, str(mart_dir))
    mtimes_before = get_file_mtimes(mart_dir / "route_weeks", "*.parquet")
    late_record = {
        "delivery_id": -1,
        "route_id": 1,
        "planned_arrival": "2025-03-12",
        "delay_minutes": 999,
    }
    land_file(
        source_dir, "deliveries", "late", make_arrow_table("deliveries", [late_record])
    )
    assert_matches_sql(
        jobs.stream_route_lateness(spark, source_dir, str(mart_dir)),
        jobs.stream_route_lateness,
        source_dir,
    )
    rewritten_files = mtimes_before ^ get_file_mtimes(
        mart_dir / "route_weeks", "*.parquet"
    )
    assert {path.parent.name for path, _ in rewritten_files} == {"month=2025-03-01"}


def test_running_stream_ingests_new_files_until_stopped(spark, tiny, tmp_path):
    job = jobs.stream_competitor_price_changes
    observations = pq.read_table(f"{tiny}/competitor_listings.parquet")
    land_file(tmp_path, "competitor_listings", "first", observations.slice(0, 100))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job, spark, str(tmp_path), str(tmp_path / "mart"), Pace(interval="1 second")
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            land_file(
                tmp_path, "competitor_listings", "second", observations.slice(100)
            )
            # Wait twice: the first call may return after a trigger that listed the directory before the file landed.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), job, tiny)


def test_delivery_deadline_is_96_hours_inclusive(spark, tmp_path):
    placed_at = datetime(2026, 3, 6, 12)
    deadline = placed_at + timedelta(hours=96)
    orders = [
        {
            "order_id": n,
            "order_status": "OPEN",
            "recorded_at": placed_at + timedelta(days=n // 5),
        }
        for n in range(1, 6)
    ]
    delivery_events = [
        (1, "DELIVERED", deadline),
        (2, "PARTIAL", deadline + timedelta(seconds=1)),
        (3, "FAILED", placed_at),
        (4, "PARTIAL", datetime(2020, 1, 1)),
    ]
    deliveries = [
        dict(zip(("order_id", "delivery_status", "recorded_at"), event))
        for event in delivery_events
    ]
    land_file(
        tmp_path, "outlet_orders", "all", make_arrow_table("outlet_orders", orders)
    )
    land_file(tmp_path, "deliveries", "all", make_arrow_table("deliveries", deliveries))

    def collect_undelivered_ids(**options):
        return collect_tuples(
            jobs.stream_undelivered_orders(
                spark, str(tmp_path), str(tmp_path / "mart"), **options
            ),
            "order_id",
        )

    assert collect_undelivered_ids() == [(2,), (3,), (5,)]
    assert collect_undelivered_ids(now=deadline + timedelta(hours=1)) == [(2,), (3,)]


def test_loads_are_idempotent_and_order_independent(spark, tiny, tmp_path):
    inputs = Inputs(spark, tiny)
    mart = Mart(spark, tmp_path)
    response_loads, listing_loads = map(
        cut_into_loads, (incremental.RESPONSE_CUTOFFS, incremental.OBSERVATION_CUTOFFS)
    )
    for n in (2, 0, 2, 1):
        incremental.merge_responses(
            mart,
            inputs["carrier_responses"].filter(response_loads[n].covers("fetched_at")),
        )
        incremental.merge_sightings(
            mart, inputs.listings.filter(listing_loads[n].covers("last_seen"))
        )
    for job in (incremental.invoice_status_upsert, incremental.listing_latest_upsert):
        assert_matches_sql(job(spark, tiny, mart.path), job, tiny)


@pytest.mark.parametrize(
    ("job", "stored", "sources"),
    [
        (
            incremental.incremental_mart_refresh,
            "monthly_fill_rate",
            ["outlet_orders", "order_lines"],
        ),
        (incremental.invoice_status_upsert, "current_invoices", ["carrier_responses"]),
        (
            incremental.listing_latest_upsert,
            "current_listings",
            ["competitor_listings"],
        ),
    ],
)
def test_new_and_late_files_match_full_rebuild_and_changed_cutoffs_add_no_duplicates(
    spark, small, tmp_path, job, stored, sources
):
    source_dir = copy_sources(small, tmp_path / "source files", skip=sources)
    mart_dir = tmp_path / "mart"
    tables = {name: pq.read_table(f"{small}/{name}.parquet") for name in sources}
    for name, table in tables.items():
        land_file(source_dir, name, "most", table.slice(3, len(table) - 6))
    job(spark, source_dir, str(mart_dir))
    mtimes_before = get_file_mtimes(mart_dir / stored, "*.parquet")

    for name, table in tables.items():
        land_file(source_dir, name, "late", table.slice(0, 3))
        land_file(source_dir, name, "new", table.slice(len(table) - 3))
    assert_matches_sql(job(spark, source_dir, str(mart_dir)), job, small)
    mtimes_after = get_file_mtimes(mart_dir / stored, "*.parquet")
    assert mtimes_before != mtimes_after and (
        mtimes_before & mtimes_after or len(mtimes_after) <= 2
    )

    current_rows = collect_tuples(
        job(spark, source_dir, str(mart_dir)).drop("last_load")
    )
    assert get_file_mtimes(mart_dir / stored, "*.parquet") == mtimes_after
    assert (
        collect_tuples(
            job(spark, source_dir, str(mart_dir), [date(2026, 1, 15)]).drop("last_load")
        )
        == current_rows
    )


def test_price_history_merge_is_idempotent(spark, tiny, tmp_path):
    first, second = (
        collect_tuples(incremental.price_history_merge(spark, tiny, str(tmp_path)))
        for _ in range(2)
    )
    assert first == second
    assert {row[-1] for row in first} == {"kept", "closed", "added"}
