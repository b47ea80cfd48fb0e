from fractions import Fraction

import pytest

from supplymart.llm import shingles, spanning
from supplymart.operators.graphs import connected_components
from supplymart.workspace import store
from tests.llm.support import (
    brute_force_links,
    documents,
    generate_near_duplicates,
    generate_text,
    shingle_set,
)
from tests.support import collect_tuples


def span(spark, texts, class_id_expr, main_class="0L"):
    shingled_df = shingles.with_shingles(documents(spark, texts), 2).filter(
        "size(shingles) > 0"
    )
    sets_df = store(shingled_df.selectExpr("doc_id AS set_id", "shingles", "parity"))
    members_df = sets_df.selectExpr(
        "set_id",
        f"{class_id_expr} AS class_id",
        f"{main_class} AS main_class",
        "size(shingles) size",
    )
    return store(spanning.find_spanning_edges(members_df, sets_df, Fraction(4, 5)))


@pytest.mark.parametrize(
    ("limit", "value"), [("SETS_PER_BLOCK", 20), ("SHINGLES_PER_BLOCK", 1000)]
)
def test_edges_meet_threshold_and_clusters_match_brute_force_across_blocks(
    spark, monkeypatch, limit, value
):
    monkeypatch.setattr(spanning, limit, value)
    texts = generate_near_duplicates()
    edges_df = span(spark, texts, "set_id")
    sets = [shingle_set(text, 2) for text in texts]
    assert all(
        5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
        for a, b in collect_tuples(edges_df)
    )
    expected = [
        (doc_id, component_id)
        for doc_id, _, component_id in brute_force_links(texts, 80, 2)[0]
        if doc_id != component_id
    ]
    assert collect_tuples(connected_components(edges_df)) == expected


def test_non_member_finds_its_only_match_in_any_block_of_main_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(spanning, "SETS_PER_BLOCK", 4)
    words_per_doc = [[f"w{n}x{pos}" for pos in range(101)] for n in range(20)]
    # Full texts, then slices exactly at the similarity threshold, then slices one shingle below it.
    texts = [
        " ".join(doc_words[word_slice])
        for word_slice in (slice(101), slice(81), slice(21, 101))
        for doc_words in words_per_doc
    ]
    edges_df = span(spark, texts, "IF(set_id < 20, 0L, set_id)")
    assert collect_tuples(edges_df) == [(20 + n, n) for n in range(20)]


def test_tile_emits_one_edge_per_cluster_merge(spark):
    texts = [f"{generate_text('base', 60)} own{n}" for n in range(200)]
    assert span(spark, texts, "set_id % 50", main_class="-1L").count() == 49
    assert span(spark, texts, "0L").count() == 0
