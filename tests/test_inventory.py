"""Test the inventory snapshot jobs on a small dataset with hand-computed expected results."""

import logging
from datetime import date, timedelta
from decimal import Decimal

import pytest

from supplymart.plans import inventory, quality
from supplymart.sources.schemas import get_declared_columns
from tests.support import make_arrow_table, land_file, collect_tuples

SNAPSHOT_DATE = date(2026, 6, 1)


def day(offset: int) -> date:
    return SNAPSHOT_DATE + timedelta(offset)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    snapshots = [
        (1, 1, day(-14), 1, None, 3),
        *[(2, 1, SNAPSHOT_DATE, 1, day(0), 5)] * 3,
        (3, 1, SNAPSHOT_DATE, 1, day(3), 10),
        (4, 1, SNAPSHOT_DATE, 1, day(10), 2),
        (5, 1, SNAPSHOT_DATE, 1, day(11), 20),
        (6, 9, None, 1, None, 1),
        (7, 1, None, 9, None, 1),
        (8, 1, day(7), 9, None, -1),
        (9, 1, day(7), 1, None, None),
    ]
    order_dates = {1: day(-28), 2: day(-1), 3: day(4)}
    line_rows = [
        (1, 1, 9, 0, 99),
        (2, 1, 50, 42, 42),
        (3, 1, 22, 0, 0),
        (3, 2, 1, 0, 0),
        (3, 9, 1, 0, 0),
        (4, 1, 7, 0, None),
    ]
    line_columns = (
        "order_id",
        "product_id",
        "ordered_qty",
        "allocated_qty",
        "delivered_qty",
    )
    tables = {
        "inventory_snapshots": [
            dict(zip(get_declared_columns("inventory_snapshots"), row))
            for row in snapshots
        ],
        "warehouses": [{"warehouse_id": 1}],
        "products": [
            {"product_id": 1, "list_price_inr": Decimal(2)},
            {"product_id": 2},
        ],
        "outlets": [{"outlet_id": 1, "outlet_code": "OUT1", "is_deleted": 0}],
        "outlet_orders": [
            {
                "order_id": n,
                "outlet_id": 1,
                "order_date": order_date,
                "order_status": "OPEN",
            }
            for n, order_date in order_dates.items()
        ],
        "deliveries": [
            {"delivery_id": n, "order_id": n, "warehouse_id": 1} for n in order_dates
        ],
        "order_lines": [
            {"order_line_id": n, "qty_uom": "EACH", **dict(zip(line_columns, row))}
            for n, row in enumerate(line_rows)
        ],
    }
    path = tmp_path_factory.mktemp("stock")
    for name, rows in tables.items():
        land_file(path, name, "all", make_arrow_table(name, rows))
    return str(path)


def test_inventory_build_assigns_first_matching_outcome_and_is_idempotent(
    spark, folder, tmp_path, caplog
):
    with caplog.at_level(logging.WARNING):
        first, second = (
            collect_tuples(inventory.inventory_mart_build(spark, folder, str(tmp_path)))
            for _ in range(2)
        )
    assert (
        first
        == second
        == [
            (1, None, "no_date", 1, None, None, None),
            (1, day(-14), "loaded", 1, 3, 6, None),
            (1, SNAPSHOT_DATE, "loaded", 4, 37, 74, 14),
            (1, SNAPSHOT_DATE, "repeat", 2, None, None, None),
            (1, day(7), "bad_quantity", 1, None, None, None),
            (1, day(7), "unknown_product", 1, None, None, None),
            (9, None, "unknown_warehouse", 1, None, None, None),
        ]
    )
    assert (
        "2 stock rows are quarantined as repeat" in caplog.text
        and "over a week" in caplog.text
    )
    assert collect_tuples(
        spark.table("near_expiry_stock"), "snapshot_date", "near_expiry_eaches"
    ) == [(SNAPSHOT_DATE, 37)]


def test_fractional_daily_demand_consumes_earliest_expiring_stock_first(spark, folder):
    projection_df = inventory.expiry_loss_projection(spark, folder)
    assert collect_tuples(
        projection_df, "expiry_date", "recent_eaches", "unsold_eaches", "loss_inr"
    ) == [
        (day(0), 42, 5, 10),
        (day(3), 42, 6, 12),
        (day(10), 42, 0, 0),
        (day(11), 42, 10, 20),
    ]


def test_unallocated_lines_join_latest_snapshot_before_order(spark, folder):
    result_df = inventory.unallocated_stock_check(spark, folder)
    assert [
        row[1:]
        for row in collect_tuples(
            result_df, "order_line_id", "snapshot_date", "usable_eaches", "verdict"
        )
    ] == [
        (None, None, "unknown"),
        (day(-14), 3, "too_little"),
        (SNAPSHOT_DATE, 22, "in_stock"),
        (SNAPSHOT_DATE, 0, "out_of_stock"),
        (SNAPSHOT_DATE, None, "unknown"),
    ]


def test_exclusion_audit_accounts_for_every_order_line(spark, folder):
    assert collect_tuples(quality.order_line_exclusion_audit(spark, folder)) == [
        (None, "no_order", 1, 0, 7, 0),
        (date(2026, 5, 1), "reported", 2, 0, 59, 141),
        (SNAPSHOT_DATE, "reported", 3, 0, 24, 0),
    ]
