"""Tests for business rule thresholds and edge cases, using inputs small enough to verify by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from supplymart.operators import (
    audits,
    cleaning,
    cold_chain,
    fill_rate,
    freight,
    inventory,
    presentation,
    price_history,
    timeliness,
)
from tests.support import assert_rows_equal, make_df, source, collect_tuples


@pytest.fixture(scope="module")
def outlets(spark):
    codes = {1: "OUT1", 2: "OUT2", 3: "TST3", 4: None}
    rows = [
        {"outlet_id": key, "outlet_code": code, "region_id": 1, "is_deleted": 0}
        for key, code in codes.items()
    ]
    return cleaning.clean_outlets(source(spark, "outlets", rows))


@pytest.fixture(scope="module")
def orders(spark):
    rows = [
        {
            "order_id": key,
            "outlet_id": key,
            "order_status": "OPEN",
            "order_date": date(2026, 3, key),
        }
        for key in range(1, 5)
    ]
    return source(spark, "outlet_orders", rows)


def make_order_lines(spark, *rows):
    """Build order lines in eaches from (order_id, product_id, ordered_qty, delivered_qty) tuples."""
    columns = (
        "order_line_id",
        "order_id",
        "product_id",
        "ordered_qty",
        "delivered_qty",
    )
    records = [
        {**dict(zip(columns, (n, *row))), "qty_uom": "EACH"}
        for n, row in enumerate(rows, 1)
    ]
    return cleaning.quantities_to_eaches(source(spark, "order_lines", records))


def test_city_aliases_replace_whole_values_only(spark):
    cities = [" Bangalore\xa0", "bangalore", "New Delhi", "New Delhi East", None]
    outlets_df = source(
        spark,
        "outlets",
        [{"outlet_id": n, "city": city} for n, city in enumerate(cities)],
    )
    normalized_cities = [
        city
        for _, city in collect_tuples(
            cleaning.normalize_city(outlets_df), "outlet_id", "city_clean"
        )
    ]
    assert normalized_cities == [
        "Bengaluru",
        "bangalore",
        "Delhi",
        "New Delhi East",
        None,
    ]


def test_conversion_to_eaches_requires_exact_uom_match(spark):
    units = [
        ("CASE", 12),
        ("EACH", None),
        ("KG", 12),
        ("CASE", None),
        ("case", 12),
        ("CASE", 0),
    ]
    rows = [
        {
            "order_line_id": n,
            "qty_uom": uom,
            "case_pack_at_order": case_pack,
            "ordered_qty": 3,
        }
        for n, (uom, case_pack) in enumerate(units)
    ]
    converted_df = cleaning.quantities_to_eaches(source(spark, "order_lines", rows))
    assert [
        eaches
        for _, eaches in collect_tuples(converted_df, "order_line_id", "ordered_eaches")
    ] == [36, 3, None, None, None, 0]


def test_partner_orders_keep_utc_timestamp_and_add_local_time(spark):
    raw_timestamps = [
        ("PARTNER_API", "2026-03-31T19:00:00Z"),
        ("ERP_WEB", "2026-03-31T19:00:00Z"),
        (None, "2026-03-31"),
    ]
    rows = [
        {"order_id": n, "source_system": system, "created_at": text}
        for n, (system, text) in enumerate(raw_timestamps)
    ]
    parsed_df = cleaning.parse_order_times(source(spark, "outlet_orders", rows))
    assert collect_tuples(
        parsed_df, "order_id", "created_at_parsed", "created_at_local"
    ) == [
        (0, datetime(2026, 3, 31, 19), datetime(2026, 4, 1, 0, 30)),
        (1, None, None),
        (2, datetime(2026, 3, 31), datetime(2026, 3, 31)),
    ]


def test_fill_rate_is_uncapped_and_excludes_test_and_null_outlet_codes(
    spark, orders, outlets
):
    lines_df = make_order_lines(
        spark, (1, 1, 4, 5), (1, 1, None, 1), (2, 1, 0, 0), (3, 1, 9, 1), (4, 1, 9, 1)
    )
    assert collect_tuples(
        fill_rate.by_outlet(lines_df, orders, outlets), "outlet_id", "fill_rate_eaches"
    ) == [(1, 1.5), (2, None)]


def test_worst_outlets_rounds_half_to_even(spark, orders, outlets):
    worst_outlets_df = fill_rate.worst_outlets(
        make_order_lines(spark, (1, 1, 2000, 1225), (2, 1, 2000, 1227)),
        orders,
        outlets,
        5,
    )
    assert collect_tuples(worst_outlets_df, "rank", "outlet_code", "fill_rate_pct") == [
        (1, "OUT1", 61.2),
        (2, "OUT2", 61.4),
    ]


def test_otif_boundaries(spark, orders, outlets):
    deliveries = [
        ("DELIVERED", 0),
        ("DELIVERED", 60),
        ("DELIVERED", 61),
        ("DELIVERED", None),
        ("PARTIAL", 0),
    ]
    rows = [
        {
            "delivery_id": n,
            "order_id": 1,
            "delivery_status": status,
            "delay_minutes": delay,
        }
        for n, (status, delay) in enumerate(deliveries)
    ]
    regions_df = source(spark, "regions", [{"region_id": 1, "region_name": "North"}])
    otif_df = timeliness.otif_by_region(
        source(spark, "deliveries", rows), orders, outlets, regions_df
    )
    assert_rows_equal(otif_df, [(1, "North", 5, 2, 0.4, 0.2)])


def test_route_ranking_requires_ten_deliveries_and_counts_delays_over_two_hours(spark):
    delays_by_route = {1: [120, 121, None, *[0] * 7], 2: [500] * 9}
    rows = [
        {"route_id": route_id, "delay_minutes": delay}
        for route_id, delays in delays_by_route.items()
        for delay in delays
    ]
    ranked_df = timeliness.rank_routes(
        timeliness.route_lateness(source(spark, "deliveries", rows))
    )
    assert_rows_equal(ranked_df, [(1, 10, 1, 0.1, False, 1)])


def test_delivery_with_any_chilled_line_counts_once_as_chilled(spark):
    products_df = source(
        spark, "products", [{"product_id": 1, "is_chilled": 1}, {"product_id": 2}]
    )
    lines_df = make_order_lines(
        spark, (1, 1, 1, 1), (1, 2, 1, 1), (2, 2, 1, 1), (3, 99, 1, 1), (None, 1, 1, 1)
    )
    deliveries_df = source(
        spark,
        "deliveries",
        [
            {"order_id": key, "temperature_excursion_flag": 1}
            for key in (1, 2, 3, 4, None)
        ],
    )
    assert_rows_equal(
        cold_chain.excursion_rates(deliveries_df, lines_df, products_df),
        [(0, 1, 1, 100.0), (1, 1, 1, 100.0)],
    )


def test_fuel_proxy_sums_cost_at_line_and_delivery_grain(spark):
    delivery = {
        "delivery_id": 1,
        "order_id": 1,
        "warehouse_id": 7,
        "fuel_cost_inr": Decimal(100),
    }
    proxy_df = freight.fuel_proxy(
        source(spark, "deliveries", [delivery]),
        make_order_lines(spark, *[(1, 1, 5, 5)] * 3),
    )
    assert_rows_equal(proxy_df, [(7, 1, Decimal(300), Decimal(100), 15, 20.0)])


@pytest.mark.parametrize(
    ("costs", "basis"),
    [([Decimal(5), None], "billed"), ([None, None], "proxy"), (None, "proxy")],
)
def test_freight_falls_back_only_when_no_warehouse_was_billed(spark, costs, basis):
    schema_template = (
        "warehouse_id bigint, {} decimal(28,2), total_delivered_eaches bigint"
    )
    billed_df = costs and make_df(
        spark,
        schema_template.format("total_freight_cost_inr"),
        [(n, cost, 2) for n, cost in enumerate(costs)],
    )
    proxy_df = make_df(
        spark, schema_template.format("total_fuel_cost_inr"), [(0, Decimal(9), 2)]
    )
    assert set(
        collect_tuples(
            freight.get_cost_with_fallback(billed_df, proxy_df), "cost_basis"
        )
    ) == {(basis,)}


def windows(spark, *day_ranges):
    """Build price history for product 1 from (start_day, end_day) ranges in March 2026."""
    rows = [
        {
            "price_history_id": n,
            "product_id": 1,
            "effective_from": start_day and date(2026, 3, start_day),
            "effective_to": end_day and date(2026, 3, end_day),
        }
        for n, (start_day, end_day) in enumerate(day_ranges, 1)
    ]
    return source(spark, "product_price_history", rows)


def test_as_of_price_join_duplicates_lines_in_overlaps_and_keeps_lines_in_gaps(
    spark, orders
):
    lines_df = make_order_lines(
        spark, *((order_id, 1, 1, 1) for order_id in (1, 2, 3, 4, 99))
    )
    priced_df = price_history.price_as_of_order(
        lines_df, orders, windows(spark, (1, 1), (3, 3), (3, None), (None, 9))
    )
    assert collect_tuples(priced_df, "order_id", "price_history_id") == [
        (1, 1),
        (2, None),
        (3, 2),
        (3, 3),
        (4, 3),
    ]


def test_price_window_audit_detects_gaps_overlaps_and_invalid_ranges(spark, orders):
    lines_df = make_order_lines(
        spark, *((order_id, 1, 1, 1) for order_id in (1, 2, 3, 4))
    )
    violations_df = price_history.audit_price_windows(
        windows(spark, (1, 1), (3, None), (4, 6), (9, None), (5, 4)), lines_df, orders
    )
    assert_rows_equal(
        violations_df,
        [
            (2, 1, "gap", date(2026, 3, 2), date(2026, 3, 2), 1),
            (3, 1, "overlap", date(2026, 3, 4), date(2026, 3, 6), 1),
            (4, 1, "overlap", date(2026, 3, 9), None, 0),
            (5, 1, "invalid", None, None, 0),
        ],
    )


def test_order_total_check_tolerates_differences_under_one_rupee(spark):
    header_totals = {1: "100.99", 2: "101.00", 3: "99.00", 4: None}
    rows = [
        {"order_id": key, "order_value_gross_inr": value and Decimal(value)}
        for key, value in header_totals.items()
    ]
    lines_df = source(
        spark,
        "order_lines",
        [{"order_id": key, "line_value_inr": Decimal(100)} for key in header_totals],
    )
    mismatches_df = audits.find_order_total_mismatches(
        source(spark, "outlet_orders", rows), lines_df
    )
    assert collect_tuples(mismatches_df, "order_id", "difference_inr") == [
        (2, 1),
        (3, -1),
    ]


def test_column_profile_compares_by_value_and_includes_empty_tables(spark):
    readings_df = make_df(
        spark,
        "id int, x double, note string",
        [(1, 0.0, ""), (2, -0.0, " "), (3, None, None)],
    )
    profile_df = audits.profile_columns(
        {"readings": readings_df, "nothing": make_df(spark, "day date", [])}
    )
    assert collect_tuples(profile_df) == [
        ("nothing", "day", 0, 0, 0, False),
        ("readings", "id", 3, 0, 3, True),
        ("readings", "note", 3, 1, 2, False),
        ("readings", "x", 3, 1, 1, False),
    ]


def test_orphan_audit_passes_on_empty_table(spark):
    tables = {
        "child": make_df(spark, "k bigint", []),
        "parent": make_df(spark, "k bigint", [(1,)]),
    }
    assert collect_tuples(audits.orphan_keys(tables, [("child", "k", "parent")])) == [
        ("child.k", 0, 0, 0, 0, True)
    ]


def test_near_expiry_uses_latest_snapshot_per_warehouse(spark):
    snapshot_date = date(2026, 6, 1)
    batches = [
        (1, date(2026, 5, 1), 1, date(2026, 5, 2), 1000),
        (1, snapshot_date, 1, date(2026, 5, 31), 1),
        (1, snapshot_date, 1, snapshot_date, 2),
        (1, snapshot_date, 2, date(2026, 7, 1), 3),
        (1, snapshot_date, 2, date(2026, 7, 2), 4),
        (1, snapshot_date, 99, snapshot_date, 5),
        (2, date(2026, 4, 1), 2, None, 6),
    ]
    schema = "warehouse_id bigint, snapshot_date date, product_id bigint, expiry_date date, on_hand_eaches bigint"
    products_df = source(
        spark,
        "products",
        [
            {"product_id": n, "list_price_inr": Decimal(10), "is_chilled": n % 2}
            for n in (1, 2)
        ],
    )
    warehouses_df = source(
        spark, "warehouses", [{"warehouse_id": n} for n in (1, 2, 3)]
    )
    stock_df = inventory.near_expiry_stock(
        make_df(spark, schema, batches), products_df, warehouses_df
    )
    assert collect_tuples(stock_df) == [
        (1, snapshot_date, 15, 10, 1, 100, 50, 10),
        (2, date(2026, 4, 1), 6, 0, 0, 60, 0, 0),
        (3, *[None] * 7),
    ]


def test_report_formatting_and_region_filter(spark):
    row = (2, 0.6125, 2.675, datetime(2026, 3, 8, 2, 30, 5, 999), ["a", "b"])
    df = make_df(
        spark,
        "region_id bigint, rate double, cost double, at timestamp_ntz, tags array<string>",
        [row],
    )
    formatted_df = presentation.format_report(
        presentation.flatten_for_export(df), ["rate"], ["cost"], {"rate": "Rate %"}
    )
    assert formatted_df.first().asDict() == {
        "region_id": 2,
        "Rate %": 61.2,
        "cost": 2.68,
        "at": "2026-03-08 02:30:05",
        "tags": "a, b",
    }
    assert [
        presentation.in_region(df, region_id).count() for region_id in (None, 1, 2)
    ] == [1, 0, 1]
