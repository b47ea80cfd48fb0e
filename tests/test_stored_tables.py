from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from supplymart import workspace
from supplymart.operators.current_state import make_upsert_merge
from supplymart.sources import files
from supplymart.sources.schemas import SourceError
from supplymart.sources.stored import StoredTable
from tests.support import get_file_mtimes, make_df, collect_tuples

MAY, JUNE = date(2026, 5, 1), date(2026, 6, 1)


def totals(spark, *rows):
    return make_df(spark, "month date, n bigint", rows)


@pytest.fixture(params=[None, "month"])
def table(spark, tmp_path, request) -> StoredTable:
    return StoredTable(spark, str(tmp_path / "totals"), request.param)


def open_monthly_table(spark, folder) -> StoredTable:
    """Return a fresh handle to the month-partitioned table, simulating a new run."""
    return StoredTable(spark, str(folder / "totals"), "month")


def test_replace_writes_a_plain_parquet_directory(spark, table):
    with pytest.raises(SourceError):
        table.read()
    table.replace(totals(spark, (MAY, 1), (None, 2)))
    table.replace(
        table.read().selectExpr("add_months(month, 1) AS month", "n + 1 AS n")
    )
    assert (
        collect_tuples(spark.read.parquet(table.path), "month", "n")
        == collect_tuples(table.read())
        == [(None, 3), (JUNE, 2)]
    )
    table.replace(totals(spark))
    assert table.read().isEmpty() and table.read().dtypes == totals(spark).dtypes


def test_replace_archives_files_from_previous_run(spark, tmp_path):
    open_monthly_table(spark, tmp_path).replace(totals(spark, (MAY, 1)))
    open_monthly_table(spark, tmp_path).replace(totals(spark, (JUNE, 2)))
    assert collect_tuples(
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
    ) == [(2,)]
    assert len(get_file_mtimes(tmp_path / "_replaced", "*.parquet")) == 1


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(totals(spark, (MAY, 1)))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            table.read().withColumn("n", raise_error("disk full").cast("bigint"))
        )
    table.finish_stopped_write()
    assert collect_tuples(table.read()) == [(MAY, 1)]


@pytest.mark.parametrize("renames_done", range(3))
def test_next_run_recovers_upsert_interrupted_between_renames(
    spark, tmp_path, monkeypatch, renames_done
):
    open_monthly_table(spark, tmp_path).replace(totals(spark, (MAY, 1), (JUNE, 2)))
    allowed_renames = [files.rename] * renames_done
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(files, "rename", lambda *args: allowed_renames.pop()(*args))
        open_monthly_table(spark, tmp_path).upsert(
            totals(spark, (MAY, 10), (JUNE, 20)), make_upsert_merge(["n"])
        )
    open_monthly_table(spark, tmp_path).upsert(
        totals(spark, (MAY, 10), (JUNE, 20)), make_upsert_merge(["n"])
    )
    assert collect_tuples(open_monthly_table(spark, tmp_path).read()) == [
        (MAY, 1),
        (MAY, 10),
        (JUNE, 2),
        (JUNE, 20),
    ]


def test_upsert_rewrites_only_affected_partitions_and_drops_empty_ones(spark, tmp_path):
    table = open_monthly_table(spark, tmp_path)
    merge_fn = make_upsert_merge(["month"], keep="n > 0")
    table.upsert(totals(spark, (MAY, 1), (JUNE, 2), (None, 3)), merge_fn)
    may_mtimes = get_file_mtimes(tmp_path / "totals" / f"month={MAY}")
    table.upsert(totals(spark, (JUNE, 0), (None, 20)), merge_fn)
    table.upsert(totals(spark), merge_fn)
    assert collect_tuples(table.read()) == [(None, 20), (MAY, 1)]
    assert may_mtimes and may_mtimes < get_file_mtimes(table.path) == get_file_mtimes(
        tmp_path
    )


def test_output_paths_use_configured_shared_folder(spark):
    assert workspace.new_output_path(spark, "mart").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoints_use_configured_shared_folder(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    assert workspace.checkpoint(spark.range(3)).count() == 3
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )
    assert not list(tmp_path.rglob("part-*"))


def test_cluster_does_not_fall_back_to_local_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
