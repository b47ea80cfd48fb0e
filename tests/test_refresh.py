"""Tests for building the mart, resuming a failed refresh, and querying the results."""

import logging
from datetime import date

import pyarrow.parquet as pq
import pytest

from supplymart import cli, crosscheck
from supplymart.operators import price_history
from supplymart.periods import AS_OF
from supplymart.plans import (
    builds,
    cold_chain,
    competitors,
    dashboard,
    freight,
    service,
    views,
)
from supplymart.plans.inputs import Inputs
from supplymart.sources.mart import Mart
from supplymart.sources.schemas import SourceError
from supplymart.sources.stored import StoredTable
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    copy_sources,
    get_file_mtimes,
    make_source_folder,
    land_file,
    rows,
    run_sql,
    collect_tuples,
)


@pytest.fixture(scope="module")
def refreshed(spark, tiny, tmp_path_factory):
    mart = Mart(spark, tmp_path_factory.mktemp("mart"))
    return mart, collect_tuples(builds.full_refresh_run(spark, tiny, mart.path))


@pytest.fixture
def command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args):
        exit_code = cli.main([str(arg) for arg in args])
        return exit_code, "".join(capsys.readouterr())

    return run_cli


def test_refresh_output_matches_reference_sql(refreshed, tiny, tmp_path):
    mart, row_counts = refreshed
    # The last step reads the listings written by step 3, so use them as the reference SQL's input too.
    sources = copy_sources(tiny, tmp_path, skip=["competitor_listings"])
    land_file(
        sources,
        "competitor_listings",
        "scraped",
        mart["raw_competitor_listings"].toArrow(),
    )

    def get_expected_rows(job):
        return run_sql(crosscheck.get_report_sql(job), sources)[1]

    listing_count = len(get_expected_rows(builds.listing_mart_build))
    assert row_counts == sorted(
        [
            *(
                (name, 1, count)
                for name, count, _ in get_expected_rows(builds.core_mart_build)
            ),
            (
                "fact_freight_invoices",
                2,
                len(get_expected_rows(freight.freight_invoice_ingest)),
            ),
            (
                "dim_carriers",
                2,
                len(get_expected_rows(freight.carrier_dimension_ingest)),
            ),
            ("raw_competitor_listings", 3, listing_count),
            ("competitor_listings_matched_all", 4, listing_count),
            (
                "competitor_price_gap",
                4,
                len(get_expected_rows(competitors.competitor_price_gap)),
            ),
            (builds.TOP_PRODUCTS_TABLE, 4, 20),
        ]
    )
    assert_matches_sql(
        mart[builds.TOP_PRODUCTS_TABLE], builds.price_gap_mart_build, sources
    )


def test_refresh_reports_row_counts_without_rescanning_tables(spark, tiny, tmp_path):
    counts_df = builds.full_refresh_run(spark, tiny, str(tmp_path))
    assert counts_df.dtypes == [
        ("table_name", "string"),
        ("step_no", "int"),
        ("row_count", "bigint"),
    ]
    assert counts_df.inputFiles() == []
    for name, _, count in collect_tuples(counts_df):
        parquet_count = sum(
            pq.read_metadata(path).num_rows
            for path in (tmp_path / name).rglob("*.parquet")
        )
        assert (
            count
            == parquet_count
            == Mart(spark, tmp_path).table(name).figures()["rows"]
        )


def test_row_counts_handle_nulls_duplicates_empty_tables_and_missing_metrics(
    spark, refreshed, tmp_path
):
    mart = Mart(spark, tmp_path / "mart")
    carrier_count = mart.store("dim_carriers", refreshed[0]["dim_carriers"]).count()
    sources = make_source_folder(
        tmp_path / "sources",
        outlet_orders=rows("order_id", (1,), (1,)),
        order_lines=rows("order_line_id order_id", (1, 1), (2, None), (2, None)),
    )
    row_counts = collect_tuples(
        builds.full_refresh_run(spark, sources, mart.path), "table_name", "row_count"
    )
    assert len(row_counts) == 16
    assert {name: count for name, count in row_counts if count} == {
        "dim_carriers": carrier_count,
        "order_lines": 3,
        views.ORDERS: 2,
        views.LINES: 4,
        builds.PRICED_TABLE: 2,
    }


def test_price_position_reads_materialized_price_gaps(
    spark, tiny, tmp_path, monkeypatch
):
    sources = copy_sources(tiny, tmp_path)
    original_store = Mart.store
    inputs_by_table = {}
    land_file(
        sources,
        "competitor_listings",
        "again",
        pq.read_table(f"{tiny}/competitor_listings.parquet"),
    )
    land_file(
        sources,
        "competitor_listings",
        "blank",
        make_arrow_table("competitor_listings", [{"city": "mumbai"}]),
    )

    def spy_store(mart, name, table, measures):
        inputs_by_table[name] = {path.split("/")[-2] for path in table.inputFiles()}
        return original_store(mart, name, table, measures)

    monkeypatch.setattr(Mart, "store", spy_store)
    assert_matches_sql(
        builds.price_gap_mart_build(spark, sources),
        builds.price_gap_mart_build,
        sources,
    )
    assert inputs_by_table[builds.TOP_PRODUCTS_TABLE] == {
        builds.GAPS_TABLE,
        "order_lines.parquet",
        "products.parquet",
    }


@pytest.mark.parametrize(
    "days", [[date(1969, 12, 31), None, date(2026, 3, 1), date(2026, 3, 1)], [None]]
)
def test_prices_lines_without_rescanning_orders(spark, tmp_path, monkeypatch, days):
    price_windows = [
        (1, date(1960, 1, 1), None),
        (2, date(2026, 3, 1), date(2030, 1, 1)),
        (3, None, None),
    ]
    sources = make_source_folder(
        tmp_path,
        outlet_orders=rows(
            "order_id order_date", *((min(i, 2), day) for i, day in enumerate(days))
        ),
        order_lines=rows(
            "order_line_id order_id", *enumerate([0, 1, 2, 9, None]), product_id=1
        ),
        product_price_history=rows(
            "price_history_id effective_from effective_to", *price_windows, product_id=1
        ),
    )
    inputs = Inputs(spark, sources)
    original_replace = StoredTable.replace
    subquery_plans = {}

    def spy_replace(table, df, *args, **kwargs):
        subqueries = df._jdf.queryExecution().optimizedPlan().subqueriesAll().toString()
        subquery_plans[table.path.rpartition("/")[2]] = subqueries
        original_replace(table, df, *args, **kwargs)

    monkeypatch.setattr(StoredTable, "replace", spy_replace)
    priced_df = builds.build_core(inputs, Mart(spark, tmp_path / "mart"))[
        builds.PRICED_TABLE
    ]
    expected_df = price_history.price_as_of_order(
        inputs.lines, inputs.orders, inputs["product_price_history"]
    )
    assert (
        collect_tuples(priced_df, *expected_df.columns)
        == collect_tuples(expected_df)
        != []
    )
    assert (
        "LocalRelation" in subquery_plans[builds.PRICED_TABLE]
        and "parquet" not in subquery_plans[builds.PRICED_TABLE]
    )


def test_order_date_range_falls_back_to_scan_without_stored_metrics(spark, tmp_path):
    mart = Mart(spark, tmp_path)
    mart.store(
        views.ORDERS,
        spark.sql(
            "SELECT DATE '2026-03-09' AS order_date, DATE '2026-03-01' AS order_month"
        ),
    )
    assert collect_tuples(builds._get_order_date_range(mart), "order_date") == [
        (date(2026, 3, 9),)
    ]


def test_registered_views_read_stored_tables(spark, refreshed, tiny):
    assert len(views.register_views(refreshed[0].read_all())) == 7
    for view, job in {
        "fill_rate_by_outlet": service.fill_rate_by_outlet,
        "cold_chain_excursions": cold_chain.cold_chain_excursions,
        "freight_cost_proxy_by_warehouse": freight.fuel_proxy_by_warehouse,
        "freight_cost_real_by_warehouse": builds.freight_mart_build,
    }.items():
        assert_matches_sql(spark.table(view), job, tiny)


def test_query_parameters_prevent_sql_injection(spark, refreshed, tiny):
    # Synthetic SQL injection payload.
    payload = "1') OR 1 = 1 --"
    assert {
        row[0]
        for row in collect_tuples(
            service.regional_manager_report(spark, tiny, ["2", payload])
        )
    } == {"2"}
    assert views.query_mart(
        refreshed[0], "SELECT * FROM dim_outlets WHERE city = :city", {"city": payload}
    ).isEmpty()


def test_failed_refresh_reports_failing_step_and_resumes(
    spark, refreshed, tiny, tmp_path, caplog
):
    sources = copy_sources(tiny, tmp_path / "sources", skip=["site_pages"])
    mart = Mart(spark, tmp_path / "mart")
    with caplog.at_level(logging.WARNING), pytest.raises(
        builds.RefreshError, match=r"step 3 \(listings\)"
    ):
        builds.full_refresh_run(spark, sources, mart.path, run_id="nightly")
    assert "order_time_unparsed" in caplog.text and "No billed cost" in caplog.text
    assert "fact_freight_invoices" in mart and "competitor_price_gap" not in mart

    mtimes_before_resume = get_file_mtimes(mart.table("fact_order_lines_priced").path)
    land_file(
        sources, "site_pages", "late", pq.read_table(f"{tiny}/site_pages.parquet")
    )
    assert (
        collect_tuples(
            builds.full_refresh_run(spark, sources, mart.path, run_id="nightly")
        )
        == refreshed[1]
    )
    assert (
        get_file_mtimes(mart.table("fact_order_lines_priced").path)
        == mtimes_before_resume
    )
    assert 0 < mart["failed_card_sample"].count() <= 5


def test_core_build_fails_on_missing_column_before_writing(spark, tiny, tmp_path):
    sources = copy_sources(tiny, tmp_path / "sources", skip=["deliveries", "regions"])
    land_file(
        sources,
        "deliveries",
        "part-0",
        pq.read_table(f"{tiny}/deliveries.parquet").drop(["delay_minutes"]),
    )
    with pytest.raises(
        SourceError, match="regions is missing; table deliveries lacks delay_minutes"
    ):
        builds.core_mart_build(spark, sources, str(tmp_path / "mart"))
    assert not (tmp_path / "mart").exists()


def test_freight_build_requires_core_tables_when_mart_path_is_given(
    spark, tiny, tmp_path
):
    with pytest.raises(SourceError, match="fact_deliveries_clean"):
        builds.freight_mart_build(spark, tiny, str(tmp_path))


def test_feed_without_carriers_leaves_dimension_unchanged(spark, tiny, tmp_path):
    responses = pq.read_table(
        f"{tiny}/carrier_responses.parquet", filters=[("endpoint", "!=", "carriers")]
    )
    land_file(tmp_path, "carrier_responses", "invoices", responses)
    mart = Mart(spark, tmp_path / "mart")
    invoices_only = Inputs(spark, tmp_path)
    assert "dim_carriers" not in builds.build_freight(invoices_only, mart, AS_OF)
    carriers = collect_tuples(
        builds.build_freight(Inputs(spark, tiny), mart, AS_OF)["dim_carriers"]
    )
    assert (
        collect_tuples(builds.build_freight(invoices_only, mart, AS_OF)["dim_carriers"])
        == carriers
    )


def test_core_only_refresh_is_idempotent_and_falls_back_to_fuel_cost(
    spark, refreshed, tiny, tmp_path, command
):
    assert (
        command("refresh", "--source", tiny, "--mart", tmp_path, "--core-only")[0] == 0
    )
    rerun_df = builds.full_refresh_run(spark, tiny, str(tmp_path), core_only=True)
    assert collect_tuples(rerun_df) == [row for row in refreshed[1] if row[1] == 1]
    assert all(
        spark.read.parquet(str(tmp_path / name)).count() == count
        for name, _, count in collect_tuples(rerun_df)
    )
    panels = dashboard.build_panels(Mart(spark, tmp_path), region_id=1)
    assert "Price position" not in panels
    assert set(collect_tuples(panels["Freight"], "cost_basis")) == {("proxy",)}
    assert set(collect_tuples(panels["Worst outlets"], "region_id")) == {(1,)}


def test_cli_subcommands(spark, refreshed, tiny, tmp_path, command):
    mart_path = refreshed[0].path
    assert "otif_by_region" in command("list")[1]
    exit_code, output = command("dashboard", "--mart", mart_path)
    assert exit_code == 0 and "billed" in output and "Price position" in output
    query = "SELECT region_name FROM otif_by_region WHERE region_id = :id"
    assert (
        command(
            "sql",
            query,
            "--mart",
            mart_path,
            "--param",
            "id=1",
            "--output",
            tmp_path / "out",
        )[0]
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1
    assert (
        "2026-01-01"
        in command(
            "run",
            "period_completeness",
            "--source",
            tiny,
            "--as-of",
            "2026-03-31",
            "--rows",
            99,
        )[1]
    )


def test_cli_reports_errors_with_nonzero_exit_code(tiny, tmp_path, command):
    exit_code, output = command(
        "refresh", "--source", tmp_path / "absent", "--mart", tmp_path / "mart"
    )
    assert exit_code == 1 and "step 1 (core)" in output
    assert command("run", "otif_by_region", "--source", tiny, "--mart", tmp_path) == (
        1,
        "error: otif_by_region does not take --mart\n",
    )
