"""Tests for reports served from a persisted data mart."""

import logging
import shutil
from datetime import date
from decimal import Decimal
from fractions import Fraction
from pathlib import Path

import pytest

from supplymart import crosscheck
from supplymart.operators.orders import one_line_per_order
from supplymart.operators.scorecards import PageSpec
from supplymart.periods import Period, last_complete_month
from supplymart.plans import (
    builds,
    cold_chain,
    competitors,
    freight,
    mart_reports,
    sales,
    service,
    views,
)
from supplymart.sources.mart import Mart
from supplymart.sources.schemas import OPERATIONAL_TABLES, SourceError
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    get_file_mtimes,
    get_final_plan,
    make_df,
    land_file,
    run_sql,
    settings,
    collect_tuples,
)

REPORTS = {
    "otif": (service.otif_by_region, "rank"),
    "routes": (service.route_lateness_ranking, "rank LIMIT 20"),
    "cold_chain": (cold_chain.cold_chain_excursions, "has_chilled_item"),
    "freight": (builds.freight_mart_build, "warehouse_id"),
    "fuel_proxy": (freight.fuel_proxy_by_warehouse, "warehouse_id NULLS FIRST"),
    "returns": (sales.returns_by_class_and_reason, "rank"),
    "prices": (builds.price_gap_mart_build, "rank"),
}
ONE_DECIMAL_SCALE_FACTORS = {
    "otif_rate_60min_grace": 100,
    "otif_rate_strict": 100,
    "pct_late_over_2hr": 100,
    "price_gap_pct": 1,
}


def expected_cells(folder, *excluded_reports):
    for report in REPORTS.keys() - set(excluded_reports):
        job, order_by = REPORTS[report]
        fields, rows = run_sql(
            f"FROM ({crosscheck.get_report_sql(job)}) ORDER BY {order_by}", folder
        )
        for row_no, row in enumerate(rows, 1):
            for field, value in zip(fields, row):
                if value is None or isinstance(value, str):
                    yield report, row_no, field, value, None
                elif field != "rank":
                    exact_value = Fraction(value).limit_denominator(
                        10**8
                    ) * ONE_DECIMAL_SCALE_FACTORS.get(field, 1)
                    yield report, row_no, field, None, float(
                        round(
                            exact_value, 1 if field in ONE_DECIMAL_SCALE_FACTORS else 2
                        )
                    )


def test_report_pack_contains_each_report_and_does_not_modify_mart(full_mart, small):
    mtimes_before = get_file_mtimes(full_mart.path)
    pack_df = mart_reports.mart_report_pack(
        full_mart.spark, "no sources", full_mart.path
    ).checkpoint()
    assert_rows_equal(pack_df.drop("label"), expected_cells(small, "fuel_proxy"))
    assert (
        pack_df.filter("label IS NULL").isEmpty()
        and get_file_mtimes(full_mart.path) == mtimes_before
    )


def test_one_line_per_order_preserves_view_results_with_nulls_duplicates_and_unknown_products(
    spark,
):
    products_df = make_df(
        spark,
        "product_id bigint, is_chilled int",
        [(1, 0), (1, 0), (2, 0), (2, 1), (3, None), (None, 1)],
    )
    lines_df = make_df(
        spark,
        "order_id bigint, product_id bigint, delivered_eaches bigint",
        [
            (1, 1, 5),
            (1, 1, 5),
            (1, 2, 7),
            (2, 0, 1),
            (2, 3, -1),
            (3, 0, 4),
            (3, None, 2),
            (4, 1, None),
            (None, 2, 9),
        ],
    ).selectExpr("*", "10L AS ordered_eaches")
    per_order_df = one_line_per_order(lines_df, products_df)
    assert collect_tuples(per_order_df) == [
        (1, 2, 30, 17),
        (2, 3, 20, 0),
        (3, None, 20, 6),
        (4, 1, 10, None),
    ]
    assert one_line_per_order(lines_df.limit(0), products_df).isEmpty()

    tables = {
        "products": products_df,
        views.DELIVERIES: make_df(
            spark,
            "order_id bigint, warehouse_id bigint, temperature_excursion_flag int",
            [
                (1, 1, 1),
                (1, 1, 1),
                (2, 2, 0),
                (3, 3, 1),
                (4, 4, None),
                (5, 1, 1),
                (None, 1, 1),
            ],
        ),
        "warehouses": spark.range(5).selectExpr(
            "id warehouse_id", "string(id) warehouse_code", "'' warehouse_name"
        ),
        builds.INVOICES_TABLE: spark.sql(
            "SELECT '1' warehouse_code, 68 amount_inr, 0 detention_charge_inr"
        ),
    }
    for name in ("cold_chain_excursions", views.BILLED_FREIGHT_VIEW):
        expected_df, actual_df = (
            views.register_views(tables | {views.LINES: df}, [name])[name]
            for df in (lines_df, per_order_df)
        )
        assert collect_tuples(actual_df) == collect_tuples(expected_df) != []


def test_core_mart_falls_back_to_fuel_cost_and_omits_prices_with_warnings(
    full_mart, small, tmp_path, caplog
):
    for name in views.CORE_TABLES:
        shutil.copytree(Path(full_mart.path) / name, tmp_path / name)
    with caplog.at_level(logging.WARNING):
        pack_df = mart_reports.build_report_pack(Mart(full_mart.spark, tmp_path))
    assert_rows_equal(pack_df.drop("label"), expected_cells(small, "freight", "prices"))
    assert "no billed freight" in caplog.text and "no price tables" in caplog.text


@pytest.mark.parametrize(
    "report", [mart_reports.mart_report_pack, mart_reports.front_page_report]
)
def test_missing_mart_error_lists_missing_tables(spark, tiny, tmp_path, report):
    with pytest.raises(SourceError, match="lacks .*fact_orders_clean"):
        report(spark, tiny, str(tmp_path))


def test_front_page_labels_and_half_even_rounding(spark, tmp_path):
    base_delivery = {"order_id": 1, "route_id": 1, "delivery_status": "DELIVERED"}
    tables = {
        "regions": [{"region_id": 1}],
        "products": [{"product_id": 1, "is_chilled": 1, "mrp_inr": Decimal(1)}],
        "outlets": [
            {
                "outlet_id": 1,
                "outlet_code": "OUT1",
                "city": "Bangalore",
                "region_id": 1,
                "is_deleted": 0,
            }
        ],
        "outlet_orders": [
            {
                "order_id": 1,
                "outlet_id": 1,
                "order_date": date(2026, 5, 31),
                "order_status": "OPEN",
            }
        ],
        "order_lines": [
            {
                "order_id": 1,
                "product_id": 1,
                "qty_uom": "EACH",
                "ordered_qty": 2000,
                "delivered_qty": 1401,
            }
        ],
        "deliveries": [
            {
                **base_delivery,
                "delivery_id": n,
                "delay_minutes": 60 if n < 3 else 121,
                "temperature_excursion_flag": int(n == 0),
            }
            for n in range(16)
        ],
    }
    for name in OPERATIONAL_TABLES:
        land_file(tmp_path, name, "all", make_arrow_table(name, tables.get(name, [])))
    report_rows = collect_tuples(mart_reports.front_page_report(spark, str(tmp_path)))
    assert [row[1:] for row in report_rows if row[0] == "quarter"] == [
        (0, "Cold Chain Excursions", "6.2 / 100"),
        (0, "Fill Rate (eaches)", "70.0%"),
        (0, "OTIF (60-min grace)", "18.8%"),
        (0, "Routes >2hr Late (>10% of deliveries)", "100%"),
        (1, "City", "Bengaluru"),
        (1, "Fill Rate %", "70.0"),
        (1, "Ordered (eaches)", "2000"),
        (1, "Outlet", None),
        (1, "Outlet Code", "OUT1"),
    ]
    assert [row[3] for row in report_rows if row[0] == "last_month"] == [None] * 4
    assert_rows_equal(
        service.overview_kpis(spark, str(tmp_path)),
        [(3 / 16, 1401 / 2000, 6.25, 100.0)],
    )


def test_batched_front_pages_match_individually_built_pages(full_mart):
    page_specs = {
        "mid-month": PageSpec(Period(date(2025, 2, 10), date(2025, 3, 9)), 3),
        "figures only": PageSpec(last_complete_month(), 0),
        "no orders": PageSpec(Period(date(2020, 1, 1), date(2020, 1, 31)), 5),
    }
    expected = [
        (name, *row)
        for name, spec in page_specs.items()
        for row in collect_tuples(mart_reports.build_front_page(full_mart, *spec))
    ]
    assert len(expected) == 3 * 4 + 3 * 5
    assert_rows_equal(mart_reports.build_front_pages(full_mart, page_specs), expected)


def test_monthly_front_page_prunes_order_line_partitions(full_mart):
    with settings(full_mart.spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(
            mart_reports.build_front_page(full_mart, last_complete_month(), 5)
        )
    scans = [
        line for line in plan.splitlines() if "FileScan" in line and views.LINES in line
    ]
    assert scans and all(
        "2026-06-01" in scan.partition("PartitionFilters")[2].partition("]")[0]
        for scan in scans
    )


def test_price_reports_from_mart_skip_listing_matching(full_mart, small):
    for job in (
        competitors.price_position_all_cities,
        competitors.price_gap_by_city_category,
    ):
        report_df = job(full_mart.spark, small, mart_dir=full_mart.path)
        assert "Python" not in get_final_plan(report_df)
        assert_matches_sql(report_df, job, small)


def test_overview_scans_order_lines_once(spark, tiny):
    plan = get_final_plan(service.overview_kpis(spark, tiny))
    assert (
        sum(
            "FileScan" in line and "product_id" in line and "order_id" in line
            for line in plan.splitlines()
        )
        == 1
    )
