import random
from collections import Counter

import numpy as np
import pytest

from supplymart.llm import arrays, jobs, minhash
from tests.llm.support import (
    brute_force_links,
    documents,
    generate_near_duplicates,
    generate_text,
    add_conflicting_columns,
)
from tests.support import make_df, settings, collect_tuples


@pytest.mark.parametrize(
    ("percent", "width", "max_outsiders"), [(80, 2, 8), (75, 5, 0), (60, 3, 10_000)]
)
def test_clusters_match_brute_force_for_each_bucket_strategy(
    spark, percent, width, max_outsiders
):
    texts = generate_near_duplicates()
    with settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1" if max_outsiders == 8 else "10m"},
    ):
        clusters_df = minhash.duplicate_classes(
            documents(spark, texts), percent / 100, width, max_outsiders=max_outsiders
        )
    assert collect_tuples(clusters_df) == [
        (*row, row[0] == row[2]) for row in brute_force_links(texts, percent, width)[0]
    ]


def test_paired_banding_needs_fewer_minhashes_than_standard_banding():
    banding = minhash.Banding.for_threshold(0.8)
    assert (banding.n_collections, banding.collection_size) == (24, 3)
    assert (
        banding.miss_probability(0.8)
        < 1e-6
        < minhash.Banding(23, 3).miss_probability(0.8)
    )
    assert 1 - banding.miss_probability(0.02) < 1e-7
    with pytest.raises(ValueError, match="too low"):
        minhash.Banding.for_threshold(0.1)


@pytest.mark.parametrize("shared", [20, 40, 60, 80])
def test_bucket_collision_rate_matches_prediction(shared):
    banding = minhash.Banding.for_threshold(0.8)
    n_pairs = 4000
    set_size = 50 + shared // 2
    unions = np.random.default_rng(shared).integers(0, 2**64, (n_pairs, 100), np.uint64)
    bounds = arrays.sizes_to_bounds(np.full(n_pairs, set_size))
    left_keys, right_keys = (
        banding.half_keys(sets.ravel(), bounds)
        for sets in (unions[:, :set_size], unions[:, -set_size:])
    )
    miss_rate = ((left_keys == right_keys).sum(axis=1) < 2).mean()
    predicted = banding.miss_probability(shared / 100)
    assert miss_rate == pytest.approx(
        predicted, abs=4 * np.sqrt(predicted * (1 - predicted) / n_pairs)
    )


def test_similarity_threshold_is_inclusive_for_long_texts(spark):
    words = [f"w{n}" for n in range(100_001)]
    texts = [" ".join(part) for part in (words, words[:80_001], words[20_001:])]
    assert collect_tuples(
        minhash.duplicate_classes(documents(spark, texts), 0.8, 2)
    ) == [(0, 100_000, 0, True), (1, 80_000, 0, False), (2, 79_999, 2, True)]


def test_banding_alone_resolves_large_cluster_with_one_pair_per_document(
    spark, monkeypatch
):
    base_words = generate_text("base", 300).split()
    pair_counts = []
    original_confirm = minhash._confirm
    texts = [
        " ".join([*base_words[: n % 300], f"own{n}", *base_words[n % 300 + 1 :]])
        for n in range(900)
    ]
    texts += [generate_text("copied", 40)] * 900 + [
        generate_text(n, 40) for n in range(900)
    ]
    monkeypatch.setattr(
        minhash,
        "_confirm",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_confirm(pairs, *args),
    )
    monkeypatch.delattr(minhash, "_pairs_in_crowds")
    cluster_sizes = Counter(
        collect_tuples(
            minhash.duplicate_classes(documents(spark, texts), 0.8, 2), "component_id"
        )
    )
    assert (
        cluster_sizes.most_common(3) == [((0,), 900), ((900,), 900), ((1800,), 1)]
        and sum(pair_counts) < 950
    )


def test_near_threshold_variants_and_shared_passage_match_brute_force(spark):
    rng = random.Random(7)
    base_words = generate_text("base", 120).split()
    passage = generate_text("passage", 60)
    edit_positions = [rng.sample(range(120), rng.randint(3, 6)) for _ in range(400)]
    texts = [
        " ".join(
            f"own{n}" if pos in positions else word
            for pos, word in enumerate(base_words)
        )
        for n, positions in enumerate(edit_positions)
    ]
    texts += [f"{generate_text(n, rng.randint(6, 40))} {passage}" for n in range(400)]
    expected = brute_force_links(texts, 80, 2)[0]
    assert 100 < len({component for _, _, component in expected}) < 700
    assert (
        collect_tuples(
            minhash.duplicate_classes(documents(spark, texts), 0.8, 2).drop("kept")
        )
        == expected
    )


def test_near_threshold_variants_generate_under_two_pairs_per_document(
    spark, monkeypatch
):
    rng = random.Random(3)
    base_words = generate_text("base", 80).split()
    edit_positions = [rng.sample(range(80), rng.randint(3, 4)) for _ in range(1200)]
    texts = [
        " ".join(
            f"own{n}" if pos in positions else word
            for pos, word in enumerate(base_words)
        )
        for n, positions in enumerate(edit_positions)
    ]
    pair_counts = []

    def record_pair_counts(func):
        return lambda pairs, *args: pair_counts.append(pairs.count()) or func(
            pairs, *args
        )

    for name in ("_confirm", "connected_components"):
        monkeypatch.setattr(minhash, name, record_pair_counts(getattr(minhash, name)))
    clusters_df = minhash.duplicate_classes(documents(spark, texts), 0.8, 2)
    assert (
        collect_tuples(clusters_df.drop("kept")) == brute_force_links(texts, 80, 2)[0]
    )
    assert max(pair_counts) < 2 * len(texts)


def test_tiling_buckets_without_search_preserves_clusters(spark, monkeypatch):
    monkeypatch.setattr(minhash, "CHEAP_SEARCH", 1)
    monkeypatch.setattr(
        minhash, "_hub_pairs", lambda entries: make_df(spark, "a bigint, b bigint", [])
    )
    texts = generate_near_duplicates()
    clusters_df = minhash.duplicate_classes(
        documents(spark, texts), 0.8, 2, max_outsiders=0
    )
    assert (
        collect_tuples(clusters_df.drop("kept")) == brute_force_links(texts, 80, 2)[0]
    )


def test_handles_edge_case_rows(spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 60)
    rows = [
        (5, text),
        (5, text),
        (7, text),
        (8, "short"),
        (8, other_text),
        (9, f"{other_text} more"),
        (None, text),
        (1, None),
    ]
    docs_df = add_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows),
        "set_id",
        "kept",
        "parity",
        "half_keys",
    )
    assert collect_tuples(minhash.duplicate_classes(docs_df)) == [
        (1, 0, 1, True),
        (5, 46, 5, True),
        (7, 46, 5, False),
        (8, 56, 8, True),
        (9, 57, 8, False),
    ]
    assert collect_tuples(minhash.duplicate_classes(documents(spark, [None, ""]))) == [
        (0, 0, 0, True),
        (1, 0, 1, True),
    ]
    assert minhash.duplicate_classes(documents(spark, [])).collect() == []
