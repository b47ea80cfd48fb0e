"""Test upserts into tables that are range-partitioned by ID."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from supplymart.operators.current_state import make_upsert_merge
from supplymart.sources import files, key_ranges
from supplymart.sources.stored import StoredTable
from tests.support import get_file_mtimes, make_df, collect_tuples


def open_invoices_table(spark, folder: Path) -> StoredTable:
    return StoredTable(spark, str(folder / "invoices"), key_ranges.RANGE_COLUMN)


def load(spark, folder: Path, ids, version: int) -> None:
    changes_df = make_df(
        spark, "id string, version int", ((str(key), version) for key in ids)
    )
    key_ranges.upsert(
        open_invoices_table(spark, folder), "id", changes_df, make_upsert_merge(["id"])
    )


def collect_range_stats(spark, folder: Path) -> list[tuple]:
    """Return the row count and min and max numeric ID of each key range, ordered by partition name."""
    df = (
        open_invoices_table(spark, folder)
        .read()
        .withColumn("n", col("id").try_cast("int"))
    )
    return [
        row[1:]
        for row in collect_tuples(
            df.groupBy(key_ranges.RANGE_COLUMN).agg(count("*"), F.min("n"), F.max("n"))
        )
    ]


def versions(spark, folder: Path) -> list[tuple]:
    return collect_tuples(
        open_invoices_table(spark, folder).read().groupBy("version").count()
    )


@pytest.fixture
def small_ranges(monkeypatch):
    monkeypatch.setattr(key_ranges, "MIN_IDS_PER_RANGE", 64)


def test_upserting_latest_one_percent_of_ids_rewrites_about_one_percent_of_rows(
    spark, tmp_path
):
    def make_invoices(start: int, version: int):
        return spark.range(start, 10_000_000).selectExpr(
            "'INV' || lpad(id, 9, '0') AS id", f"{version} AS version"
        )

    key_ranges.upsert(
        open_invoices_table(spark, tmp_path),
        "id",
        make_invoices(0, 1),
        lambda existing_df, changes_df: changes_df,
    )
    mtimes_before = get_file_mtimes(tmp_path / "invoices", "*.parquet")
    key_ranges.upsert(
        open_invoices_table(spark, tmp_path),
        "id",
        make_invoices(9_900_000, 2),
        make_upsert_merge(["id"]),
    )
    mtimes_after = get_file_mtimes(tmp_path / "invoices", "*.parquet")
    assert (
        100_000
        <= sum(
            pq.read_metadata(path).num_rows for path, _ in mtimes_after - mtimes_before
        )
        < 140_000
    )
    assert 300 < len({path.parent for path, _ in mtimes_after}) < 500
    assert versions(spark, tmp_path) == [(1, 9_900_000), (2, 100_000)]


def test_ranges_preserve_numeric_order_and_split_as_table_grows(
    spark, tmp_path, small_ranges
):
    partition_counts = []
    for start, end in [(1, 50), (40, 1500), (1400, 12_000)]:
        load(spark, tmp_path, range(start, end), end)
        partition_counts.append(len(open_invoices_table(spark, tmp_path).partitions()))
    range_stats = collect_range_stats(spark, tmp_path)
    assert 1 == partition_counts[0] < partition_counts[1] < partition_counts[2]
    assert [min_id for _, min_id, _ in range_stats] == [
        1,
        *(max_id + 1 for _, _, max_id in range_stats[:-1]),
    ]
    assert versions(spark, tmp_path) == [(50, 39), (1500, 1360), (12_000, 10_600)]


def test_arbitrary_string_ids_stay_unique_and_hot_key_does_not_skew_ranges(
    spark, tmp_path, small_ranges
):
    rng = random.Random(1)
    ids = [rng.randbytes(8).hex() for _ in range(3000)] + [
        "",
        " ",
        "a/b=c",
        "किराना",
        "x" * 5000,
        "x" * 4999 + "y",
    ]
    load(spark, tmp_path, [], 0)
    assert open_invoices_table(spark, tmp_path).read().isEmpty()
    load(spark, tmp_path, ids, 1)
    skewed_df = make_df(
        spark,
        "id string, version int",
        [(key, 2) for key in ids[-100:] + ids[-1:] * 50_000],
    )
    key_ranges.upsert(
        open_invoices_table(spark, tmp_path),
        "id",
        skewed_df,
        lambda *dfs: make_upsert_merge(["id"])(*dfs).distinct(),
    )
    assert collect_tuples(
        open_invoices_table(spark, tmp_path).read(), "id", "version"
    ) == sorted((key, 1 + (key in ids[-100:])) for key in ids)
    assert (
        max(row_count for row_count, _, _ in collect_range_stats(spark, tmp_path))
        < len(ids) / 3
    )


def test_next_load_completes_range_split_interrupted_between_renames(
    spark, tmp_path, small_ranges, monkeypatch
):
    load(spark, tmp_path, range(50), 1)
    remaining_renames = [files.rename] * 2
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(files, "rename", lambda *args: remaining_renames.pop()(*args))
        load(spark, tmp_path, range(25, 2000), 2)
    load(spark, tmp_path, range(25, 2000), 2)
    assert versions(spark, tmp_path) == [(1, 25), (2, 1975)]
