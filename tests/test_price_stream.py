"""Tests for the competitor price change stream: query plan, edge cases and partition rewrites for late data."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from supplymart.sources.folder import SourceFolder
from supplymart.streaming import jobs, state
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    get_file_mtimes,
    land_file,
    rows,
    collect_tuples,
)

JAN, FEB, MAR, APR, MAY, JUN = (date(2026, month, 10) for month in range(1, 7))


def make_price_observations(listing_id, *observations, city="pune") -> list[dict]:
    """Build synthetic rows for one listing from (date, price) pairs."""
    daily_prices = [
        (day, None if price is None else Decimal(price)) for day, price in observations
    ]
    return rows("last_seen price_inr", *daily_prices, city=city, listing_id=listing_id)


@pytest.fixture
def arrive(spark, tmp_path):
    def ingest_batch(batch_name, listings):
        land_file(
            tmp_path,
            "competitor_listings",
            batch_name,
            make_arrow_table("competitor_listings", listings),
        )
        return jobs.stream_competitor_price_changes(
            spark, str(tmp_path), str(tmp_path / "mart")
        )

    return ingest_batch


def test_price_tracking_uses_state_store_without_pandas_udfs(
    spark, tiny, tmp_path, capsys
):
    changes_df = state.track_price_changes(
        SourceFolder(spark, tiny).stream("competitor_listings")
    )
    writer = (
        changes_df.writeStream.format("noop")
        .outputMode("update")
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=str(tmp_path))
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "InPandas" not in plan


def test_handles_null_duplicate_zero_and_extreme_prices(arrive):
    assert arrive("empty", []).isEmpty()
    max_price = "9999999999999999.99"
    listings = [
        *make_price_observations(
            "a",
            (JAN, 0),
            (FEB, 9),
            (FEB, 5),
            (FEB, 5),
            (MAR, None),
            (None, 1),
            (APR, 5),
            (MAY, 4),
        ),
        *make_price_observations("A", (FEB, 7)),
        *make_price_observations("", (JAN, max_price), (FEB, f"-{max_price}")),
        *make_price_observations(None, (JAN, 1), (FEB, 2)),
        *make_price_observations("a", (JAN, 1), (FEB, 2), city=None),
    ]
    assert collect_tuples(arrive("odd", listings)) == [
        ("pune", "", FEB, JAN, Decimal(max_price), -Decimal(max_price), -200.0),
        ("pune", "a", FEB, JAN, 0, 5, None),
        ("pune", "a", MAY, APR, 5, 4, -20.0),
    ]


def test_late_observation_rewrites_only_affected_month_partitions(arrive, tmp_path):
    arrive(
        "first",
        make_price_observations("a", (JAN, 1), (FEB, 2), (APR, 4), (MAY, 5), (JUN, 6)),
    )
    mtimes_before = get_file_mtimes(tmp_path / "mart" / "price_moves", "*.parquet")
    changes_df = arrive("late", make_price_observations("a", (MAR, 4)))
    assert_matches_sql(changes_df, jobs.stream_competitor_price_changes, str(tmp_path))
    rewritten_files = mtimes_before ^ get_file_mtimes(
        tmp_path / "mart" / "price_moves", "*.parquet"
    )
    assert {path.parent.name for path, _ in rewritten_files} == {
        "month=2026-03-01",
        "month=2026-04-01",
    }


@pytest.mark.parametrize("second_hour", [11, 12, 13])
def test_keeps_lowest_daily_price_regardless_of_processing_time(
    arrive, tmp_path, monkeypatch, second_hour
):
    first_batch = [
        row
        for listing_id in "ab"
        for row in make_price_observations(listing_id, (JAN, 1), (FEB, 2), (MAR, 3))
    ]
    second_batch = [
        *make_price_observations("a", (FEB, 1), (MAY, 7), (JUN, 8)),
        *make_price_observations("b", (FEB, 9)),
    ]
    for batch_name, hour, listings in [
        ("first", 12, first_batch),
        ("second", second_hour, second_batch),
    ]:
        monkeypatch.setattr(
            F, "current_timestamp", lambda hour=hour: lit(datetime(2026, 7, 1, hour))
        )
        assert_matches_sql(
            arrive(batch_name, listings),
            jobs.stream_competitor_price_changes,
            str(tmp_path),
        )
