"""End-to-end report tests on a small synthetic dataset, with hand-computed expected results."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from supplymart.plans import competitors, freight, quality, sales, service
from tests.support import assert_rows_equal, make_source_folder, rows, collect_tuples

MARCH, APRIL = date(2026, 3, 1), date(2026, 4, 1)


@pytest.fixture(scope="module")
def business(spark, tmp_path_factory) -> str:
    invoices = rows(
        "invoice_id status amount detention_charge distance_km",
        ("A", "PAID", 15_000, 0, 10),
        ("B", "PAID", 30_000, 2_000, None),
        ("A", "DISPUTED", 10_000, None, 20),
        carrier_id="C1",
        warehouse_code="W1",
        invoice_date="2026-04-01",
    )
    responses = [
        (1, "freight_invoices", {"data": invoices}),
        (2, "carriers", [{"carrier_id": "C1", "name": "Cart Co"}]),
    ]
    return make_source_folder(
        tmp_path_factory.mktemp("business"),
        regions=[{"region_id": 1}],
        outlets=rows(
            "outlet_id outlet_code", (1, "OUT1"), (2, "TST2"), region_id=1, is_deleted=0
        ),
        outlet_orders=rows(
            "order_id outlet_id order_date order_status",
            (1, 1, date(2026, 3, 31), "PARTIAL"),
            (2, 1, APRIL, "DELIVERED"),
            (3, 1, APRIL, "CANCELLED"),
            (4, 2, APRIL, "DELIVERED"),
        ),
        order_lines=rows(
            "order_id qty_uom ordered_qty allocated_qty delivered_qty",
            (1, "CASE", 4, 3, 1),
            (2, "EACH", 10, 10, 10),
            (3, "EACH", 99, 0, 0),
            (4, "EACH", 99, 0, 0),
            case_pack_at_order=10,
        ),
        deliveries=rows(
            "delivery_id order_id warehouse_id delay_minutes",
            (1, 1, 7, 60),
            (1, 1, 7, 60),
            (2, 1, 8, 61),
            (3, 2, 8, 0),
            (4, 4, 8, 0),
            delivery_status="DELIVERED",
        ),
        returns_credit_notes=rows(
            "credit_note_id credit_note_value_inr", (1, 5), (1, 5), (1, 7), (2, 9)
        ),
        carrier_responses=rows(
            "response_id endpoint body",
            *(
                (response_id, endpoint, json.dumps(body))
                for response_id, endpoint, body in responses
            ),
            http_status=200,
            fetched_at=datetime(2026, 5, 1),
        ),
        products=rows(
            "product_id product_name mrp_inr",
            (1, "Acme Oats", 50),
            (2, "Acme Oat", 99),
            (3, "Acme Oats XL", 100),
            brand="Acme",
            pack_size_value=400.0,
            pack_size_uom="G",
        ),
        competitor_listings=rows(
            "mrp_inr",
            (110,),
            (110,),
            (55,),
            title_raw="Acme Oats",
            pack_size_raw="400 g",
        ),
    )


def test_fill_rate_attributes_order_to_first_delivery(spark, business):
    levels_df = service.fill_rate_by_level(spark, business).filter(
        "level IN ('network', 'warehouse')"
    )
    assert_rows_equal(
        levels_df,
        [
            ("network", None, 50, 20, 0.4, 0.4),
            ("warehouse", 7, 40, 10, 0.25, 0.25),
            ("warehouse", 8, 10, 10, 1.0, 1.0),
        ],
    )


def test_otif_deduplicates_deliveries_and_checks_quantities(spark, business):
    regions_df = service.otif_by_level(spark, business).filter("level = 'region'")
    assert_rows_equal(regions_df, [("region", 1, 3, 2, 1, 2 / 3, 1 / 3)])


def test_fiscal_year_starts_on_april_first(spark, business):
    expected = [(1, 2026, 4, 1, 0.25, 2, 0.5), (1, 2027, 1, 2, 1.0, 1, 1.0)]
    assert_rows_equal(service.fiscal_quarter_scorecard(spark, business), expected)


def test_shortfall_is_split_into_allocation_and_delivery_stages(spark, business):
    expected = [(7, MARCH, 40, 30, 10, 20, 1 / 3), (8, APRIL, 10, 0, 0, 0, None)]
    assert_rows_equal(service.shortfall_by_stage(spark, business), expected)


def test_only_exact_duplicate_credit_notes_count_as_surplus(spark, business):
    assert_rows_equal(
        sales.repeated_credit_notes(spark, business), [(1, 3, 2, Decimal(5))]
    )


def test_corrected_invoice_is_counted_once(spark, business):
    assert_rows_equal(
        freight.freight_leakage_by_carrier(spark, business),
        [("C1", "Cart Co", 2, 400, 100, 20, 30.0, 5.0)],
    )
    assert_rows_equal(
        freight.freight_double_counting(spark, business), [("W1", 3, 2, 550, 400, 37.5)]
    )


def test_alternative_match_must_be_within_mrp_tolerance(spark, business, tmp_path):
    for _ in range(2):
        competitors.mismatch_review_queue(spark, business, str(tmp_path))
    review_queue_df = spark.read.parquet(str(tmp_path / "mismatch_review_queue"))
    assert_rows_equal(
        review_queue_df, [("Acme Oats", "400 g", 110, 2, 1, 50, 3, 18 / 21)]
    )


@pytest.mark.parametrize(("extra_faults", "passed"), [(0, True), (1, False)])
def test_audit_thresholds_are_inclusive(spark, tmp_path, extra_faults, passed):
    lines = [
        (n, None if n < 1 + extra_faults else 1, 9 if n < 10 + extra_faults else 1)
        for n in range(1000)
    ]
    sources = make_source_folder(
        tmp_path,
        order_lines=rows(
            "order_line_id ordered_qty product_id", *lines, order_id=1, qty_uom="EACH"
        ),
        outlet_orders=[{"order_id": 1, "order_date": APRIL}],
        product_price_history=[
            {"price_history_id": 1, "product_id": 1, "effective_from": APRIL}
        ],
    )
    checks_df = quality.core_build_audit(spark, sources).filter("affected > 0")
    assert collect_tuples(checks_df, "check_name", "affected", "total", "passed") == [
        ("missing_eaches", 1 + extra_faults, 1000, passed),
        ("order_time_unparsed", 1, 1, False),
        ("price_window_missing", 10 + extra_faults, 1000, passed),
    ]


def test_day_is_flagged_low_only_below_half_of_weekday_mean(spark, tmp_path):
    wednesday_counts = [1, 2, 9] + [4] * 10
    orders = [
        {"order_date": APRIL + timedelta(weeks=week)}
        for week, n in enumerate(wednesday_counts)
        for _ in range(n)
    ]
    daily_df = quality.period_completeness(
        spark, make_source_folder(tmp_path, outlet_orders=orders)
    )
    assert daily_df.count() == 91 and collect_tuples(daily_df.filter("is_low")) == [
        (APRIL, 3, 1, 4.0, True)
    ]
