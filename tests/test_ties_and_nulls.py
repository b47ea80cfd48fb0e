"""Tests for nulls and ties in rankings, breakdowns and audits, using synthetic rows and hand-computed results."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from supplymart.plans import (
    builds,
    cleaned,
    cold_chain,
    competitors,
    freight,
    quality,
    sales,
    service,
)
from supplymart.sources.mart import Mart
from tests.support import assert_rows_equal, make_source_folder, rows, collect_tuples

JANUARY, APRIL, MAY, JUNE = (date(2026, month, 1) for month in (1, 4, 5, 6))


def make_billing_feed(invoices: list[dict]) -> list[dict]:
    page = {
        "endpoint": "freight_invoices",
        "http_status": 200,
        "fetched_at": datetime(2026, 7, 1),
    }
    return [{**page, "response_id": 1, "body": json.dumps({"data": invoices})}]


@pytest.fixture(scope="module")
def returned(spark, tmp_path_factory) -> str:
    return make_source_folder(
        tmp_path_factory.mktemp("returned"),
        products=rows("product_id abc_class", (1, "A"), (2, "B"), (3, None)),
        returns_credit_notes=rows(
            "credit_note_id product_id return_reason_code disposition return_qty credit_note_value_inr",
            (1, 1, "DAMAGED", "SCRAP", -3, 5),
            (1, 1, "DAMAGED", "SCRAP", -3, 5),
            (2, 1, None, "SCRAP", 0, 10),
            (3, 3, "damaged", None, None, 10),
            (4, 2, "DAMAGED", None, 4, None),
            (5, 2, "EXPIRED", "SCRAP", 1, -2),
            (6, 9, "DAMAGED", "RESTOCK", -1, 99),
        ),
    )


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory) -> str:
    return make_source_folder(
        tmp_path_factory.mktemp("delivered"),
        regions=rows(
            "region_id region_name",
            (1, "North"),
            (2, "South"),
            (3, "East"),
            (4, "Idle"),
        ),
        products=rows("product_id is_chilled", (1, 1), (2, None)),
        outlets=rows(
            "outlet_id outlet_code region_id",
            *[
                (1, "B", 1),
                (2, "A", 2),
                (3, "C", 3),
                (4, "tst", None),
                (5, "TST", 1),
                (6, None, 1),
                (7, "B", 1),
            ],
            is_deleted=0,
        ),
        outlet_orders=rows(
            "order_id outlet_id order_date order_status",
            *[
                (1, 1, JUNE, "OPEN"),
                (2, 2, JUNE, "OPEN"),
                (3, 3, MAY, "CANCELLED"),
                (4, 4, None, "OPEN"),
            ],
            *[(5, 5, MAY, "OPEN"), (6, 6, JUNE, "OPEN"), (7, 7, MAY, "OPEN")],
        ),
        order_lines=rows(
            "order_id product_id ordered_qty delivered_qty",
            *[
                (1, 1, 6, 3),
                (1, 2, 4, 2),
                (2, 2, 2, 1),
                (3, 1, 5, 0),
                (4, 1, 8, None),
                (5, 2, 1, 0),
                (6, 9, 1, 0),
            ],
            (7, 2, 10, 10),
            qty_uom="EACH",
        ),
        deliveries=rows(
            "delivery_id order_id delivery_status delay_minutes temperature_excursion_flag",
            *[
                (1, 1, "DELIVERED", 60, 1),
                (1, 1, "DELIVERED", 60, 1),
                (2, 1, None, -30, None),
                (3, 1, "FAILED", 0, 0),
            ],
            *[
                (4, 1, "DELIVERED", None, 0),
                (5, 2, "DELIVERED", 0, 1),
                (6, 2, "DELIVERED", 61, 0),
            ],
            *[
                (7, 3, "DELIVERED", None, None),
                (8, 4, "DELIVERED", 3, 1),
                (9, 5, "DELIVERED", 0, 0),
            ],
            (10, 6, "DELIVERED", 0, 1),
        ),
    )


@pytest.fixture(scope="module")
def listed(spark, tmp_path_factory) -> str:
    """Create sources where only product N has an N-gram pack, so pack size uniquely identifies the match candidate."""
    return make_source_folder(
        tmp_path_factory.mktemp("listed"),
        products=rows(
            "product_id pack_size_value mrp_inr",
            *[
                (1, 1.0, 100),
                (2, 2.0, 0),
                (3, 3.0, 50),
                (4, 4.0, 50),
                (5, 5.0, None),
                (6, 6.0, 20),
            ],
            brand="Acme",
            product_name="Acme Oats",
            pack_size_uom="G",
        ),
        order_lines=rows(
            "product_id line_value_inr",
            (2, 30),
            (1, 10),
            (1, 20),
            (1, None),
            (3, -5),
            (4, None),
            (9, 7),
            (None, 999),
        ),
        competitor_listings=rows(
            "pack_size_raw city retailer price_inr mrp_inr",
            *[
                ("1 g", "mumbai", retailer, 80, 110)
                for retailer in ("b", None, "a", "a")
            ],
            *[
                ("1 g", "mumbai", "z", 10, 111),
                ("1 g", "Mumbai", None, 5, None),
                ("2 g", "mumbai", "a", 0, None),
            ],
            *[
                ("3 g", "mumbai", "a", None, 50),
                ("3 g", "mumbai", "a", 9, 9),
                ("4 g", "delhi", "a", 60, 50),
            ],
            *[
                ("5 g", "delhi", "a", 1, 7),
                ("7 g", "delhi", "a", 1, 1),
                (None, "delhi", "a", 1, 1),
            ],
            title_raw="Acme Oats",
        ),
    )


def test_sign_normalization_only_affects_quantity(spark, returned):
    normalized_df = cleaned.returns_sign_normalized(spark, returned)
    assert collect_tuples(
        normalized_df,
        "credit_note_id",
        "return_qty",
        "return_qty_abs",
        "credit_note_value_inr",
    ) == [
        (1, -3, 3, 5),
        (1, -3, 3, 5),
        (2, 0, 0, 10),
        (3, None, None, 10),
        (4, 4, 4, None),
        (5, 1, 1, -2),
        (6, -1, 1, 99),
    ]


def test_credit_ranking_puts_null_keys_first_in_ties_and_null_credit_last(
    spark, returned
):
    expected = [
        (None, "damaged", 1, None, 10, 1),
        ("A", None, 1, 0, 10, 2),
        ("A", "DAMAGED", 2, 6, 10, 3),
        ("B", "EXPIRED", 1, 1, -2, 4),
        ("B", "DAMAGED", 1, 4, None, 5),
    ]
    assert_rows_equal(sales.returns_by_class_and_reason(spark, returned), expected)


def test_zero_and_null_quantities_are_not_negative(spark, returned):
    expected = [
        ("all", None, 7, 3, 300 / 7),
        *[
            ("reason", "DAMAGED", 4, 3, 75.0),
            *(("reason", code, 1, 0, 0.0) for code in (None, "damaged", "EXPIRED")),
        ],
        *[("disposition", "SCRAP", 4, 2, 50.0), ("disposition", None, 2, 0, 0.0)],
        ("disposition", "RESTOCK", 1, 1, 100.0),
    ]
    assert_rows_equal(quality.negative_returns_by_segment(spark, returned), expected)


def test_code_frequencies_are_case_sensitive_and_include_nulls_in_denominator(
    spark, returned
):
    field = "returns_credit_notes.return_reason_code"
    expected = [
        (field, "DAMAGED", 4, 4 / 7, 1),
        (field, "EXPIRED", 1, 1 / 7, 2),
        (field, "damaged", 1, 1 / 7, 3),
    ]
    assert_rows_equal(quality.code_value_census(spark, returned), expected)


def test_otif_ranking_breaks_ties_by_region_id(spark, delivered):
    expected = [
        (3, "East", 1, 0, 0.0, 0.0, 1),
        (1, "North", 4, 2, 0.5, 0.0, 2),
        (2, "South", 2, 1, 0.5, 0.5, 3),
    ]
    assert_rows_equal(service.otif_by_region(spark, delivered), expected)


def test_mean_delay_ignores_null_delays_and_keeps_null_region(spark, delivered):
    regions = [(1, 5, 4, 22.5), (2, 2, 2, 30.5), (3, 1, 0, None), (None, 1, 1, 3.0)]
    expected = [("network", None, 9, 7, 22.0), *(("region", *row) for row in regions)]
    assert_rows_equal(service.delay_profile(spark, delivered), expected)


def test_excursion_rate_is_null_for_group_without_readings(spark, delivered):
    months = [
        ("2026-06", 5, 2, 40.0, 50.0),
        ("2026-05", 1, 1, None, 0.0),
        ("unknown", 1, 0, 100.0, None),
    ]
    assert_rows_equal(
        cold_chain.cold_chain_monthly_comparison(spark, delivered),
        [*months, ("all", 7, 3, 300 / 7, 100 / 3)],
    )


def test_null_fill_rate_ranks_first_and_duplicate_outlets_are_merged(spark, delivered):
    ranked_df = service.fill_rate_period_ranking(spark, delivered)
    assert collect_tuples(
        ranked_df,
        "period",
        "rank",
        "outlet_code",
        "total_ordered_eaches",
        "fill_rate_eaches",
    ) == [
        *[
            ("all", 1, "tst", 8, None),
            ("all", 2, "A", 2, 0.5),
            ("all", 3, "B", 20, 0.75),
        ],
        *[("last_month", 1, "A", 2, 0.5), ("last_month", 2, "B", 10, 0.5)],
    ]


def test_top_skus_break_ties_by_id_and_keep_unknown_products(spark, listed):
    ranked_df = sales.top_skus_by_value(spark, listed)
    assert collect_tuples(ranked_df) == [
        (1, 1, 30),
        (2, 2, 30),
        (3, 9, 7),
        (4, 3, -5),
        (5, 4, None),
    ]
    assert collect_tuples(sales.top_skus_by_value(spark, listed, n=1)) == [(1, 1, 30)]


def test_lowest_price_ignores_flagged_listings_and_breaks_ties_by_retailer(
    spark, listed
):
    expected = [
        ("mumbai", 1, 4, 80, "a", 100, -20.0, 30),
        ("Mumbai", 1, 1, 5, None, 100, -95.0, 30),
        ("mumbai", 2, 1, 0, "a", 0, None, 30),
        ("delhi", 4, 1, 60, "a", 50, 20.0, None),
        ("delhi", 5, 1, 1, "a", None, None, None),
    ]
    assert_rows_equal(competitors.price_position_all_cities(spark, listed), expected)


def test_top_skus_without_valid_competitor_price_are_retained(spark, listed):
    position_df = builds.price_gap_mart_build(spark, listed).drop(
        "total_order_value_inr", "sku_code", "product_name"
    )
    unpriced_rows = [
        (3, 9, None, None, None, None),
        (4, 3, 50, None, None, None),
        (5, 4, 50, None, None, None),
    ]
    assert_rows_equal(
        position_df,
        [(1, 1, 100, 80, -20, -20.0), (2, 2, 0, 0, 0, None), *unpriced_rows],
    )


def test_audit_classifies_unpriced_top_skus_as_unlisted_or_rejected(
    spark, listed, tmp_path
):
    assert collect_tuples(competitors.price_position_audit(spark, listed)) == [
        (11, 2, 5, 3, 2, 1, False)
    ]
    assert collect_tuples(
        competitors.price_position_audit(spark, make_source_folder(tmp_path))
    ) == [(0, 0, 0, 0, 0, 0, True)]


def test_match_reason_counts_sum_to_total_listings(spark, listed):
    expected = [
        ("all", 13, 11, 2, 100.0, 1100 / 13),
        ("unique_brand_pack_match", 11, 11, 2, 1100 / 13, 100.0),
        ("no_candidate_brand_pack_combo", 1, 0, 0, 100 / 13, 0.0),
        ("no_brand_or_pack_parsed", 1, 0, 0, 100 / 13, 0.0),
    ]
    assert_rows_equal(competitors.match_rate_audit(spark, listed), expected)


@pytest.mark.parametrize(("cheapest", "spread"), [(100, 2.0), (0, None)])
def test_cost_spread_breaks_ties_by_lowest_warehouse_id(
    spark, tmp_path, cheapest, spread
):
    amounts = [
        ("W1", 300),
        ("W2", cheapest),
        ("W3", 300),
        ("W4", cheapest),
        ("W5", 700),
        ("w6", 1),
    ]
    sources = make_source_folder(
        tmp_path,
        warehouses=rows(
            "warehouse_id warehouse_code", *((n, f"W{n}") for n in range(1, 7))
        ),
        deliveries=rows("warehouse_id", (1,), (2,), (3,), (4,), (6,), order_id=1),
        order_lines=[{"order_id": 1, "qty_uom": "EACH", "delivered_qty": 2}],
        carrier_responses=make_billing_feed(
            rows("warehouse_code amount", *amounts, invoice_date="2026-01-01")
        ),
    )
    assert_rows_equal(
        freight.freight_cost_spread(spark, sources),
        [(6, 2, False, cheapest / 200, 1.5, 2, 1, spread)],
    )


def test_collisions_require_complete_key_and_count_only_nonblank_identifiers(
    spark, tmp_path
):
    outlets = rows(
        "outlet_id outlet_code outlet_name city gst_number phone latitude longitude",
        (1, "TST1", "Corner", "Bangalore ", "G1", "1", 1.0, 2.0),
        (2, "tst2", "Corner", "Bengaluru", "", "", 1.0, None),
        (3, None, "Corner", "Bengaluru", "G2", "1", 1.0, 2.0),
        (4, "TST4", "corner", "Bengaluru", "G1", "2", 2.0, 1.0),
        *[
            (n, "OUT", "Corner", city, "", None, None, None)
            for n, city in enumerate([None, None, " ", " "], 5)
        ],
    )
    collisions_df = quality.outlet_identity_collisions(
        spark, make_source_folder(tmp_path, outlets=outlets)
    )
    assert collect_tuples(collisions_df) == [
        ("gst", 1, 2, 1, 2, 2, 2),
        ("name_city", 1, 3, 2, 1, 1, 1),
    ]


def test_credit_notes_reconcile_with_dispatch_to_the_paisa_and_exceptions_are_queued_for_review(
    spark, tmp_path
):
    five_paise = Decimal("0.05")
    sources = make_source_folder(
        tmp_path,
        outlet_orders=[{"order_id": 1}],
        order_lines=rows(
            "order_id product_id line_value_inr ordered_qty delivered_qty",
            *[
                (1, 1, five_paise, 2, 1),
                (1, 1, five_paise, 2, 1),
                (1, 2, -five_paise, 2, 1),
                (1, 3, 9, 1, 1),
                (1, 3, 9, 0, 1),
            ],
            *[
                (1, None, 9, 1, 1),
                (2, 1, 9, 1, 1),
                (1, 4, Decimal("9" * 16), 3 * 10**9, 10**9),
            ],
        ),
        returns_credit_notes=rows(
            "order_id product_id credit_note_value_inr",
            *[
                (1, 1, Decimal("0.53")),
                (1, 1, Decimal("0.53")),
                (1, 2, Decimal("0.96")),
                (1, 3, 1),
                (1, None, 2),
            ],
            *[(2, 1, 3), (None, 1, None), (1, 4, None)],
        ),
    )
    expected = [
        (1, 1, 2, Decimal("1.06"), Decimal("0.06"), "over_credited", 1),
        (1, 2, 1, Decimal("0.96"), Decimal("-0.03"), "covered", None),
        (1, 4, 1, 0, Decimal("3" * 16), "covered", None),
        *[
            (1, 3, 1, 1, None, "unvalued", None),
            (1, None, 1, 2, None, "not_ordered", None),
        ],
        *[
            (2, 1, 1, 3, None, "no_order", None),
            (None, 1, 1, 0, None, "no_order", None),
        ],
    ]
    for _ in range(2):
        assert_rows_equal(
            sales.credit_note_reconciliation(spark, sources, str(tmp_path / "mart")),
            expected,
        )
    assert [
        verdict
        for (verdict,) in collect_tuples(
            Mart(spark, tmp_path / "mart")["credit_note_review"], "verdict"
        )
    ] == [
        "no_order",
        "no_order",
        "not_ordered",
        "over_credited",
        "over_credited",
        "unvalued",
    ]


def test_freight_is_allocated_proportionally_and_total_is_preserved(spark, tmp_path):
    invoices = [
        ("A", "W1", "2026-04-30", 99),
        ("A", "W1", "2026-04-30", 4000),
        ("B", "W2", "2026-05-01", 700),
    ]
    invoices += [
        ("C", "W1", "2026-01-01", 500),
        ("D", "W9", "2026-04-01", 1),
        ("E", "W1", "soon", 1),
    ]
    sources = make_source_folder(
        tmp_path,
        warehouses=rows("warehouse_id warehouse_code", (1, "W1"), (2, "W2")),
        carrier_responses=make_billing_feed(
            rows("invoice_id warehouse_code service_date amount", *invoices)
        ),
        outlet_orders=rows(
            "order_id outlet_id order_date",
            (1, 7, MAY),
            (2, None, JUNE),
            (3, 8, MAY),
            (4, 7, MAY),
            (5, 7, None),
        ),
        deliveries=rows(
            "delivery_id order_id warehouse_id",
            (1, 1, 1),
            (2, 1, 2),
            (3, 2, 1),
            (4, 3, 2),
            (5, 5, 1),
        ),
        order_lines=rows(
            "order_id delivered_qty",
            (1, 3),
            (1, -9),
            (2, 1),
            (3, 0),
            (4, 5),
            (5, 9),
            qty_uom="EACH",
        ),
        returns_credit_notes=rows(
            "order_id credit_note_value_inr", (1, 1), (1, 1), (3, 4), (None, 9)
        ),
    )
    expected = [
        (7, APRIL, 8, 30.0, 2, 4.0),
        (8, APRIL, 0, 0.0, 4, None),
        (None, APRIL, 1, 17.0, 0, 17.0),
    ]
    assert_rows_equal(
        freight.outlet_cost_to_serve(spark, sources),
        [*expected, (None, JANUARY, 0, 5.0, 0, None)],
    )


def test_price_history_uses_latest_record_per_site_and_point_in_time_mrp(
    spark, tmp_path
):
    def make_card(pack_size: str) -> str:
        inner_html = f'<a><strong>Acme Oats</strong></a><div class="muted">Shop . {pack_size} . Food</div>'
        return f'<div class="product-item" data-listing-id="7">{inner_html}</div>'

    def make_price_table(*prices: tuple) -> str:
        return (
            "<table>"
            + "".join(
                f"<tr><td>{day}</td><td>{price}</td></tr>" for day, price in prices
            )
            + "</table>"
        )

    pages = [
        ("https://a.example/city/x/index.html", make_card("9 g") + make_card("1 g")),
        (
            "https://a.example/product/7.html",
            make_price_table((JANUARY, 1), (MAY, 2), (JUNE, 30)),
        ),
        (
            "https://a.example/product/7.html",
            make_price_table((MAY, 3), (MAY, 15), (JUNE, "n/a")),
        ),
        ("https://b.example/product/7.html", make_price_table((MAY, 4))),
        ("https://c.example/product/7.html", make_price_table((MAY, 5))),
        ("https://c.example/robots.txt", "User-agent: *\nDisallow: /product/"),
    ]
    sources = make_source_folder(
        tmp_path,
        site_pages=rows(
            "fetch_id url html",
            *((n, *page) for n, page in enumerate(pages)),
            http_status=200,
            city="x",
        ),
        products=rows(
            "product_id product_name pack_size_value",
            (1, "Acme Oats", 1),
            brand="Acme",
            pack_size_uom="G",
        ),
        product_price_history=rows(
            "price_history_id mrp_inr effective_from effective_to",
            *[(3, 40, APRIL, None), (1, 99, MAY, MAY), (2, 10, MAY, MAY)],
            product_id=1,
        ),
    )
    expected = [
        ("https://a.example", "7", JANUARY, "x", 1, 1, False, None, None),
        ("https://a.example", "7", MAY, "x", 15, 1, False, 10, 50.0),
        ("https://a.example", "7", JUNE, "x", 30, 1, False, 40, -25.0),
        ("https://b.example", "7", MAY, "x", 4, None, None, None, None),
    ]
    assert_rows_equal(competitors.price_gap_history_build(spark, sources), expected)
