"""Compare every report and job with its reference SQL query on full tables."""

import random
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from supplymart import catalogue, crosscheck
from supplymart.sources.schemas import SOURCE_SCHEMAS
from tests.support import assert_matches_sql, land_file

JOBS = catalogue.discover_jobs()
JOBS_WITH_SQL = sorted(
    name for name, job in JOBS.items() if crosscheck.get_report_sql(job)
)

NON_NULL_COLUMNS = {
    "regions": {"region_code", "region_name"},
    "warehouses": {"warehouse_code", "warehouse_name"},
    "outlet_orders": {"recorded_at"},
    "deliveries": {"recorded_at"},
    "carrier_responses": {"pull_id", "endpoint", "fetched_at"},
    "site_pages": {"url", "fetched_at"},
    "competitor_listings": {"city"},
}
HOT_KEY_COLUMNS = {
    "outlets": ["gst_number"],
    "outlet_orders": ["outlet_id"],
    "order_lines": ["order_id", "product_id"],
    "deliveries": ["order_id", "route_id"],
    "returns_credit_notes": ["order_id"],
    "carrier_responses": ["pull_id"],
    "competitor_listings": ["listing_id", "title_raw"],
    "inventory_snapshots": ["warehouse_id", "product_id"],
}
TABLES_WITH_DUPLICATES = (
    "deliveries",
    "returns_credit_notes",
    "competitor_listings",
    "inventory_snapshots",
)
NON_EMPTY_JOBS = (
    "overview_kpis",
    "front_page_report",
    "delay_profile",
    "cold_chain_monthly_comparison",
    "freight_cost_spread",
    "listing_parse_audit",
    "match_rate_audit",
    "match_threshold_sweep",
    "price_position_audit",
    "core_build_audit",
    "core_mart_build",
    "period_completeness",
    "negative_returns_by_segment",
)


@pytest.fixture(scope="module")
def damaged(tiny, tmp_path_factory) -> str:
    """Copy the tiny dataset, injecting random nulls, duplicate rows and key skew."""
    data_dir = tmp_path_factory.mktemp("damaged")
    rng = random.Random(7)
    for table_name in SOURCE_SCHEMAS:
        table = pq.read_table(f"{tiny}/{table_name}.parquet")
        rows = table.to_pylist()
        has_id = table_name != "competitor_listings"
        nullable_columns = [
            column
            for column in table.column_names[has_id:]
            if column not in NON_NULL_COLUMNS.get(table_name, ())
        ]
        hot_key_row = dict(rows[len(rows) // 2])
        for row in rows:
            # Seed from the row's contents so that resent records get the same changes and remain exact duplicates.
            row_rng = random.Random(repr(row))
            row.update(
                {
                    column: hot_key_row[column]
                    for column in HOT_KEY_COLUMNS.get(table_name, ())
                    if row_rng.random() < 1 / 3
                }
            )
            row.update(
                {column: None for column in nullable_columns if row_rng.random() < 0.05}
            )
        if table_name in TABLES_WITH_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10) + [rows[3]] * (len(rows) // 2)
        rng.shuffle(rows)
        for part in range(3):
            land_file(
                data_dir,
                table_name,
                f"part-{part}",
                pa.Table.from_pylist(rows[part::3], table.schema),
            )
    return str(data_dir)


@pytest.fixture(scope="module")
def empty(tiny, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in SOURCE_SCHEMAS:
        land_file(
            data_dir,
            table_name,
            "part-0",
            pq.read_table(f"{tiny}/{table_name}.parquet").slice(0, 0),
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, since each one mostly waits for Spark."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    data_dirs = {
        case["tables"]: request.getfixturevalue(case["tables"]) for case in cases
    }
    # Jobs register views by name, so use a separate session per dataset to avoid collisions.
    sessions = {tables: spark.newSession() for tables in data_dirs}

    def compare(name: str, tables: str) -> None:
        assert_matches_sql(
            JOBS[name](sessions[tables], data_dirs[tables]),
            JOBS[name],
            data_dirs[tables],
        )

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        *product(JOBS_WITH_SQL, ["small", "damaged"]),
        *product(NON_EMPTY_JOBS, ["empty"]),
    ],
)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_every_job_has_a_docstring():
    assert [name for name, job in JOBS.items() if not job.__doc__] == []
