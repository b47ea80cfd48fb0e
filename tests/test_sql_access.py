"""Tests for SQL-only access to a mart."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from supplymart.operators import fill_rate
from supplymart.plans import builds, service, sql_access, views
from supplymart.plans.inputs import Inputs
from supplymart.sources.mart import Mart
from supplymart.sources.schemas import SourceError
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_file_mtimes,
    collect_operator_metrics,
    collect_tuples,
)


@pytest.fixture(scope="module")
def reader(full_mart):
    return full_mart.sql_session()


@pytest.mark.parametrize("name", views.METRIC_VIEWS)
def test_persistent_view_matches_dataframe_operator(full_mart, reader, name):
    expected_df = views.register_views(
        full_mart.read(views.METRIC_VIEWS[name].tables), [name]
    )[name]
    assert (
        reader.table(name).dtypes == expected_df.dtypes
        and not reader.catalog.getTable(name).isTemporary
    )
    assert_rows_equal(reader.table(name), collect_tuples(expected_df))


@pytest.mark.parametrize(
    ("bounds", "kept"),
    [
        (
            "DATE '2026-03-10', DATE '2026-04-02'",
            "order_date BETWEEN '2026-03-10' AND '2026-04-01'",
        ),
        ("before_day => DATE '2025-02-01'", "order_date < '2025-02-01'"),
        ("DATE '2026-06-30'", "order_date >= '2026-06-30'"),
    ],
)
def test_fill_rate_between_filters_by_date_range(spark, small, reader, bounds, kept):
    inputs = Inputs(spark, small)
    expected = collect_tuples(
        fill_rate.by_outlet(inputs.lines, inputs.orders.filter(kept), inputs.outlets)
    )
    assert expected
    assert_rows_equal(
        reader.sql(f"SELECT * FROM fill_rate_between({bounds})"), expected
    )


def test_monthly_fill_rate_prunes_to_one_partition_per_fact_table(reader):
    june_df = reader.sql(
        "SELECT * FROM fill_rate_between(?, ?)", [date(2026, 6, 1), date(2026, 7, 1)]
    )
    assert [
        count
        for node, count in collect_operator_metrics(june_df, "numPartitions")
        if node.startswith("FileScan")
    ] == [1, 1]


def test_sql_client_queries_copied_mart_without_this_library(
    spark, full_mart, small, tmp_path
):
    mart_copy = Path(shutil.copytree(full_mart.path, tmp_path / "moved mart"))
    client = spark.newSession()
    scripts = [*mart_copy.glob("*/_table.sql"), *sorted(mart_copy.glob("_views/*.sql"))]
    setup_sql = f"SET mart={mart_copy};CREATE DATABASE client;USE client;" + "".join(
        path.read_text() for path in scripts
    )
    for statement in setup_sql.split(";")[:-1]:
        client.sql(statement)
    assert_matches_sql(
        client.sql("SELECT * FROM fill_rate_by_outlet"),
        service.fill_rate_by_outlet,
        small,
    )


def test_sql_access_does_not_modify_files(full_mart, small):
    mtimes_before = get_file_mtimes(full_mart.path)
    metrics_df = sql_access.mart_sql_access(
        full_mart.spark, "no sources", full_mart.path
    )
    assert_matches_sql(metrics_df, sql_access.mart_sql_access, small)
    assert get_file_mtimes(full_mart.path) == mtimes_before


def test_rebuild_refreshes_rows_buckets_and_view_definitions(
    spark, full_mart, tiny, tmp_path
):
    mart = Mart(spark, shutil.copytree(full_mart.path, tmp_path / "it's a mart"))
    mart.store_views(
        "core_views",
        "CREATE OR REPLACE VIEW order_totals AS SELECT 1 order_id, 1 delivered_eaches;\n",
    )
    assert mart.sql_session().table("order_totals").count() == 1
    builds.core_mart_build(spark, tiny, mart.path, n_buckets=3)
    assert_matches_sql(
        mart.sql_session().table(views.FILL_RATE_VIEW),
        service.fill_rate_by_outlet,
        tiny,
    )


def test_missing_mart_raises_and_is_not_created(spark, tiny, tmp_path):
    with pytest.raises(SourceError, match="no mart in .*absent"):
        Mart(spark, tmp_path / "absent").sql_session()
    with pytest.raises(SourceError, match="lacks .*fact_freight_invoices"):
        sql_access.mart_sql_access(spark, tiny, str(tmp_path / "absent"))
    assert not (tmp_path / "absent").exists()
