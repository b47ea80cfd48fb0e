"""Test the general-purpose operators against brute-force results and under data skew."""

import random
import re
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from supplymart.operators import graphs, ranking
from supplymart.operators.shuffles import broadcast_if_small, skew_safe_join
from supplymart.plans import cleaned, crawl, service
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    make_df,
    settings,
    collect_tuples,
)

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}
# Lower the thresholds so that a few megabytes are planned like terabytes on a cluster.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture(scope="module")
def skewed_values() -> list[tuple]:
    rng = random.Random(5)
    groups = rng.choices(["hot", None, "a", "b"], [60, 30, 9, 1], k=2000) + [
        "single",
        "pair",
        "pair",
    ]
    return [
        (n, group, rng.choice([None, *range(400)])) for n, group in enumerate(groups)
    ]


def test_ranks_are_consecutive_across_partitions(spark, skewed_values):
    counters, expected = defaultdict(int), []
    for row in sorted(
        skewed_values, key=lambda row: (row[2] is None, -(row[2] or 0), row[0])
    ):
        counters[row[1]] += 1
        expected.append((*row, counters[row[1]]))
    with settings(spark, MANY_PARTITIONS_CONF):
        df = make_df(spark, "id int, grp string, value int", skewed_values)
        assert_rows_equal(
            ranking.rank_all(df, [desc("value"), "id"], within=["grp"]), expected
        )


def test_medians_are_exact_across_partitions(spark, skewed_values):
    groups = defaultdict(list)
    for _, group, value in skewed_values:
        if value is not None:
            groups[group].append(value)
    expected = [
        (group, float(statistics.median(values)), len(values))
        for group, values in groups.items()
    ]
    with settings(spark, MANY_PARTITIONS_CONF):
        df = make_df(spark, "id int, grp string, value int", skewed_values)
        assert_rows_equal(ranking.exact_median(df, "value", ["grp"]), expected)


def test_connected_components_of_long_chain_star_and_pairs(spark, monkeypatch):
    nodes = random.Random(6).sample(range(-(2**62), 2**62, 2**50), 900)
    chain = nodes[:500]
    star = nodes[500:800]
    pairs = nodes[800:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(pairs[::2], pairs[1::2]),
    ]
    groups = [chain, star, *zip(pairs[::2], pairs[1::2])]
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]
    # Limit each task to 20 edges at a time to exercise the distributed iterations.
    monkeypatch.setattr(graphs, "BATCHES_PER_COLLAPSE", 1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        assert_rows_equal(
            graphs.connected_components(
                make_df(spark, "a bigint, b bigint", edges * 2)
            ),
            expected,
        )


def test_connected_components_ignores_self_loops(spark):
    assert graphs.connected_components(
        make_df(spark, "a bigint, b bigint", [(1, 1)])
    ).isEmpty()


@pytest.mark.parametrize("max_links_per_task", [10_000, 5])
def test_single_task_and_pointer_doubling_traversals_reach_same_nodes(
    spark, max_links_per_task
):
    path = random.Random(7).sample(range(1000), 300)
    links = [
        (1, node, node == path[0], successor)
        for node, successor in zip(path, [*path[1:], path[100]])
    ]
    links += [(1, 1000 + n, False, path[n]) for n in range(50)]
    links += [
        (2, 2000, True, 2001),
        (2, 2001, False, None),
        (2, 2002, False, 2000),
        (3, 3000, False, 3000),
    ]
    reachable_df = graphs.traverse_chains(
        make_df(
            spark, "chain int, node bigint, is_start boolean, successor bigint", links
        ),
        max_links_per_task,
    )
    assert collect_tuples(reachable_df) == [
        (node,) for node in sorted([*path, 2000, 2001])
    ]


def test_skew_safe_join_matches_null_keys_only_when_enabled(spark):
    facts_df = make_df(spark, "k int", [(1,), (None,)])
    lookup_df = make_df(spark, "k int, v string", [(1, "one"), (None, "null")])
    assert collect_tuples(skew_safe_join(facts_df, lookup_df, "k", "left")) == [
        (None, None),
        (1, "one"),
    ]
    assert collect_tuples(
        skew_safe_join(facts_df, lookup_df, "k", nulls_match=True)
    ) == [(None, "null"), (1, "one")]


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_skew_safe_join_splits_skewed_partition_unlike_plain_join(spark, hot_key):
    facts_df = spark.range(150_000, numPartitions=8).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS k", "md5(string(id)) AS v"
    )
    lookup_df = facts_df.groupBy("k").count()
    with settings(spark, LARGE_DATA_CONF):
        assert "skew=true" not in get_final_plan(
            facts_df.join(lookup_df, "k", "left").agg(F.max("v"), F.max("count"))
        )
        assert "skew=true" in get_final_plan(
            skew_safe_join(facts_df, lookup_df, "k", "left").agg(
                F.max("v"), F.max("count")
            )
        )


def test_broadcast_respects_byte_limit_and_can_be_disabled(spark):
    ids_df = spark.range(100)
    assert broadcast_if_small(ids_df, 10_000) is not ids_df
    for payload in ("repeat('x', 100)", "array_repeat(id, 100)"):
        wide_df = ids_df.selectExpr("id", f"{payload} AS payload")
        assert broadcast_if_small(wide_df, 10_000) is wide_df
    with settings(spark, LARGE_DATA_CONF):
        assert broadcast_if_small(ids_df) is ids_df


def test_period_filter_is_pushed_down_and_unused_columns_are_pruned(spark, tiny):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(service.worst_outlets_last_month(spark, tiny))
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(order_date,2026-06-01\)", plan
    )
    assert "line_value_inr" not in plan and "created_at" not in plan


@pytest.mark.parametrize(
    "job",
    [
        cleaned.order_lines_priced_as_of,
        service.overview_kpis,
        crawl.listing_parse_audit,
    ],
)
def test_plans_use_only_equi_joins_and_no_python_udfs(spark, tiny, job):
    with settings(spark, LARGE_DATA_CONF):
        assert not re.search(
            "Cartesian|NestedLoop|Broadcast|Python", get_final_plan(job(spark, tiny))
        )
