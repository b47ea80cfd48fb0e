"""Test that the mart layout avoids order_id shuffles, scans of other months, and fact rescans for quality checks."""

import logging
import random
import re
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from supplymart.operators import audits, cold_chain, orders
from supplymart.periods import last_complete_month
from supplymart.plans import (
    builds,
    competitors,
    freight,
    mart_reports,
    quality,
    service,
    views,
)
from supplymart.session import SHUFFLE_CLEANUP
from supplymart.sources import stored
from supplymart.sources.mart import Mart
from tests.support import (
    assert_matches_sql,
    copy_sources,
    get_final_plan,
    make_df,
    land_file,
    collect_operator_metrics,
    run_sql,
    settings,
    collect_tuples,
)

FACT_TABLES = ("outlet_orders", "order_lines", "deliveries", "returns_credit_notes")
# Mimic a cluster, where the product catalogue is small enough to broadcast but the fact tables are not.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "16k",
    "spark.sql.maxMetadataStringLength": "1000",
}
JUNE_ROW_COUNT_SQL = "SELECT count(*) FROM {} JOIN outlet_orders USING (order_id) WHERE order_date >= '2026-06-01'"


def find_order_id_shuffles(df) -> list[str]:
    return re.findall(
        r"Exchange hashpartitioning\([^\n]*order_id[^\n]*", get_final_plan(df)
    )


def copy_with_remapped_order_ids(
    source_dir: str, target_dir: Path, remap_id, tables=FACT_TABLES
) -> str:
    output_dir = copy_sources(source_dir, target_dir, skip=tables)
    for name in tables:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        ids = map(remap_id, table[0].to_pylist(), table["order_id"].to_pylist())
        land_file(
            output_dir,
            name,
            "all",
            table.set_column(
                table.column_names.index("order_id"), "order_id", pa.array(ids)
            ),
        )
    return output_dir


@pytest.fixture(scope="module")
def shuffled(small, tmp_path_factory) -> str:
    """Copy the small dataset, randomizing order IDs so they are uncorrelated with order dates."""
    target_dir = tmp_path_factory.mktemp("shuffled")
    return copy_with_remapped_order_ids(
        small,
        target_dir,
        lambda _, order_id: order_id and random.Random(order_id).getrandbits(62),
    )


def test_report_pack_and_front_page_avoid_order_id_shuffles(full_mart, monkeypatch):
    monkeypatch.setattr(mart_reports, "checkpoint", lambda df: df)
    with settings(full_mart.spark, LARGE_DATA_CONF):
        report_pack_df = mart_reports.build_report_pack(full_mart)
        assert not find_order_id_shuffles(
            report_pack_df
        ) and "SortMergeJoin [order_id" in get_final_plan(report_pack_df)
        assert not find_order_id_shuffles(
            mart_reports.build_front_page(full_mart, None, 5)
        )
        tables = full_mart.read([views.DELIVERIES, views.LINES, "products"])
        assert not find_order_id_shuffles(
            cold_chain.tag_chilled_deliveries(*tables.values())
        )


def test_cold_chain_and_freight_reports_share_one_order_lines_scan(
    full_mart, monkeypatch
):
    checkpoint = mart_reports.checkpoint
    reduce_lines = orders.one_line_per_order
    reduced_dfs = []
    plan_nodes = []
    shuffles = []

    def checkpoint_spy(df):
        plan_nodes.extend(
            node.splitlines()[0]
            for node, _ in collect_operator_metrics(df, "numOutputRows")
        )
        shuffles.extend(
            node.splitlines()[0]
            for node, _ in collect_operator_metrics(df, "shuffleRecordsWritten")
        )
        return checkpoint(df)

    def reduce_lines_spy(lines, products):
        reduced_dfs.append(reduce_lines(lines, products))
        return reduced_dfs[-1]

    monkeypatch.setattr(mart_reports, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(mart_reports, "one_line_per_order", reduce_lines_spy)
    with settings(full_mart.spark, LARGE_DATA_CONF):
        checkpoint_spy(mart_reports.build_report_pack(full_mart))
        (per_order_df,) = reduced_dfs
        assert not per_order_df.storageLevel.useDisk and not find_order_id_shuffles(
            per_order_df
        )
    assert not [
        node
        for node in plan_nodes
        if node.startswith("FileScan") and views.LINES in node
    ]
    assert sum(node.startswith("InMemoryTableScan") for node in plan_nodes) == 2
    assert not [shuffle for shuffle in shuffles if "order_id" in shuffle]


def test_stored_views_avoid_order_id_shuffles(full_mart):
    session = full_mart.sql_session()
    with settings(session, LARGE_DATA_CONF):
        assert [
            name
            for name in views.METRIC_VIEWS
            if find_order_id_shuffles(session.table(name))
        ] == []


def test_detail_views_avoid_order_id_shuffles_and_exclude_null_keys_from_bucketed_scans(
    full_mart,
):
    with settings(full_mart.spark, LARGE_DATA_CONF):
        for name, view in views.register_views(
            full_mart.read(views.CORE_TABLES), views.ALL_VIEWS
        ).items():
            report_df = view.groupBy(view.drop("order_id").columns).count()
            assert not find_order_id_shuffles(report_df), name
            bucketed_scans = [
                line
                for line in get_final_plan(report_df).splitlines()
                if "Bucketed: true" in line
            ]
            assert all("IsNotNull(order_id)" in scan for scan in bucketed_scans), name


def test_front_page_periods_share_one_order_lines_scan(full_mart):
    with settings(full_mart.spark, LARGE_DATA_CONF):
        plan = get_final_plan(
            mart_reports.front_page_report(
                full_mart.spark, "no sources", full_mart.path
            )
        )
    assert (
        sum("FileScan" in line and views.LINES in line for line in plan.splitlines())
        == 1
    )
    assert re.search("WindowGroupLimit .* 51, Partial", plan)


def test_null_order_ids_do_not_disable_bucketing(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "HOT_KEY_ROWS", 100)
    source_dir = copy_with_remapped_order_ids(
        small,
        tmp_path / "sources",
        lambda n, order_id: order_id if n % 3 else None,
        FACT_TABLES[1:],
    )
    mart = Mart(spark, tmp_path / "mart")
    builds.core_mart_build(spark, source_dir, mart.path, n_buckets=8)
    assert all(
        "INTO 8 BUCKETS" in Path(mart.path, name, stored.DDL_FILE).read_text()
        for name in builds.ORDER_FACTS
    )
    registered_views = views.register_views(mart.read_all(), views.ALL_VIEWS)
    assert_matches_sql(
        registered_views["freight_cost_proxy_by_warehouse"],
        freight.fuel_proxy_by_warehouse,
        source_dir,
    )
    for view, count_col, from_clause in [
        ("lateness_detail", "deliveries", "deliveries"),
        (
            "returns_detail",
            "credit_notes",
            "returns_credit_notes JOIN products USING (product_id)",
        ),
    ]:
        count_sql = f"SELECT count(*), count(outlet_id) FROM {from_clause} LEFT JOIN outlet_orders USING (order_id)"
        assert (
            collect_tuples(
                registered_views[view].selectExpr(
                    f"sum({count_col})", "count(outlet_id)"
                )
            )
            == run_sql(count_sql, source_dir)[1]
        )


@pytest.mark.parametrize("chosen", [None, "false"])
def test_order_lines_shuffle_files_are_cleaned_up_before_other_facts_are_written(
    spark, tiny, tmp_path, monkeypatch, chosen
):
    session = spark.newSession()
    original_replace = stored.StoredTable.replace
    events = []
    if chosen:
        session.conf.set(SHUFFLE_CLEANUP, chosen)

    def replace_spy(table, *args, **kwargs):
        name = Path(table.path).name
        events.append((name, session.conf.get(SHUFFLE_CLEANUP)))
        original_replace(table, *args, **kwargs)
        events.append((name, "written"))

    monkeypatch.setattr(stored.StoredTable, "replace", replace_spy)
    assert_matches_sql(
        builds.core_mart_build(session, tiny, str(tmp_path)),
        builds.core_mart_build,
        tiny,
    )
    assert events[1] == (views.LINES, "written")
    assert all((name, chosen or "true") in events for name in builds.ORDER_FACTS)
    assert session.conf.get(SHUFFLE_CLEANUP, None) == chosen


def test_each_file_holds_one_bucket_sorted_by_order_id(full_mart):
    for path in Path(full_mart.path, views.LINES).rglob("*.parquet"):
        ids = pq.ParquetFile(path).read()["order_id"].drop_null().to_pylist()
        assert re.search(r"_\d{5}\.c000", path.name) and ids == sorted(ids)


def test_hot_key_disables_bucketing_only_for_skewed_table(
    spark, small, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "HOT_KEY_ROWS", 1000)
    hot_key = (
        pq.read_table(f"{small}/deliveries.parquet")["order_id"].drop_null()[0].as_py()
    )
    source_dir = copy_with_remapped_order_ids(
        small,
        tmp_path / "sources",
        lambda n, order_id: order_id if n % 3 else hot_key,
        ["order_lines"],
    )
    mart = Mart(spark, tmp_path / "mart")
    builds.core_mart_build(spark, source_dir, mart.path, n_buckets=8)
    ddl_by_table = {
        name: Path(mart.path, name, stored.DDL_FILE).read_text()
        for name in builds.ORDER_FACTS
    }
    assert [
        name for name, ddl in ddl_by_table.items() if "INTO 8 BUCKETS" not in ddl
    ] == [views.LINES]
    registered_views = views.register_views(mart.read_all())
    session = mart.sql_session()
    for view in (
        registered_views["freight_cost_proxy_by_warehouse"],
        session.table("freight_cost_proxy_by_warehouse"),
    ):
        assert_matches_sql(view, freight.fuel_proxy_by_warehouse, source_dir)


def test_monthly_front_page_prunes_other_months_deliveries_with_random_order_ids(
    spark, shuffled, tmp_path
):
    mart = Mart(spark, tmp_path)
    builds.core_mart_build(spark, shuffled, mart.path)
    scans = collect_operator_metrics(
        mart_reports.build_front_page(mart, last_complete_month(), 5), "numOutputRows"
    )
    rows_scanned = [
        count
        for scan, count in scans
        if scan.startswith("FileScan") and views.DELIVERIES in scan
    ]
    assert (
        rows_scanned
        and max(rows_scanned)
        <= run_sql(JUNE_ROW_COUNT_SQL.format("deliveries"), shuffled)[1][0][0]
    )
    front_page_df = mart_reports.front_page_report(spark, shuffled, mart.path)
    assert_matches_sql(front_page_df, mart_reports.front_page_report, shuffled)


def test_bloom_filter_drops_other_months_source_lines_before_shuffle(spark, shuffled):
    bloom_filter_conf = {
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"
    }
    with settings(
        spark, bloom_filter_conf | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        report_df = service.worst_outlets_last_month(spark, shuffled)
        shuffles = collect_operator_metrics(report_df, "shuffleRecordsWritten")
    june_order_count = run_sql(
        "SELECT count(*) FROM outlet_orders WHERE order_date >= '2026-06-01'", shuffled
    )[1][0][0]
    assert (
        0
        < max(
            count
            for shuffle, count in shuffles
            if "(order_id" in shuffle.splitlines()[0]
        )
        <= 1.05 * june_order_count
    )
    assert_matches_sql(report_df, service.worst_outlets_last_month, shuffled)


def test_small_batch_scans_only_matching_row_groups_of_static_table(
    spark, small, tmp_path
):
    lines = pq.read_table(f"{small}/order_lines.parquet").sort_by("order_id")
    pq.write_table(lines, tmp_path / "lines.parquet", row_group_size=1000)
    batch_order_ids = lines["order_id"][40_000:40_050].to_pylist()
    filtered_df = orders.filter_by_order_batch(
        spark.read.parquet(str(tmp_path)),
        make_df(spark, "order_id bigint", zip(batch_order_ids)),
    )
    assert (
        max(
            count for _, count in collect_operator_metrics(filtered_df, "numOutputRows")
        )
        <= 3000
    )
    assert filtered_df.count() == sum(
        order_id in batch_order_ids for order_id in lines["order_id"].to_pylist()
    )


def test_quality_metrics_are_recorded_on_write_and_persist_across_restarts(
    spark, full_mart, small, tiny, tmp_path, caplog
):
    audit_df = quality.core_build_audit(spark, "no sources", full_mart.path)
    assert_matches_sql(audit_df, quality.core_build_audit, small)
    assert all("/dim_outlets/" in path for path in audit_df.inputFiles())

    logs = []
    for _ in range(2):
        caplog.clear()
        with caplog.at_level(logging.INFO, builds.log.name):
            builds.full_refresh_run(
                spark, tiny, str(tmp_path), core_only=True, run_id="nightly"
            )
        logs.append(sorted(re.findall(r"(\w+): (\d+) of (\d+) rows", caplog.text)))
    expected = collect_tuples(
        quality.core_build_audit(spark, tiny), "check_name", "affected", "total"
    )
    assert logs[0] == logs[1] == [tuple(map(str, row)) for row in expected]


def test_price_metrics_are_recorded_on_write(full_mart, small):
    audit = competitors.price_position_audit(full_mart.spark, small).first().asDict()
    audit["listings"] = run_sql("SELECT count(*) FROM competitor_listings", small)[1][
        0
    ][0]
    metric_names = (
        "listings",
        "matched_listings",
        "mrp_mismatches",
        "top_products",
        "unpriced_top_products",
    )
    assert builds.get_recorded_price_metrics(full_mart) == {
        name: audit[name] for name in metric_names
    }


def test_distinct_count_avoids_shuffling_one_row_per_id(spark):
    ids_df = spark.range(-100_000, 100_000, numPartitions=4).selectExpr(
        "id", "int(id div 3) AS third"
    )
    profile_df = audits.profile_columns({"t": ids_df})
    assert collect_tuples(profile_df) == [
        ("t", "id", 200_000, 0, 200_000, True),
        ("t", "third", 200_000, 0, 66_667, False),
    ]
    assert (
        sum(
            count
            for _, count in collect_operator_metrics(
                profile_df, "shuffleRecordsWritten"
            )
        )
        < 200_000 / 40
    )


def test_bitmaps_distinguish_extreme_and_adjacent_values(spark):
    numbers = [-(2**63), -65, -64, -1, 0, 0, 63, 64, 2**63 - 1, None]
    dates = [
        date(1, 1, 1),
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(1970, 1, 1),
        None,
    ] * 2
    df = make_df(
        spark, "n bigint, day date, nothing int", zip(numbers, dates, [None] * 10)
    )
    assert collect_tuples(
        audits.profile_columns({"t": df}), "column_name", "null_count", "distinct_count"
    ) == [("day", 2, 3), ("n", 1, 8), ("nothing", 10, 0)]
