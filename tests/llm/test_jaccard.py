import random

import pytest
from pyspark.sql.functions import col

from supplymart.llm import jaccard, jobs, shingles
from supplymart.workspace import store
from tests.llm.support import (
    assert_job_matches_sql,
    brute_force_links,
    documents,
    generate_near_duplicates,
    generate_text,
    shingle_set,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, settings, collect_tuples


@pytest.fixture(scope="module")
def families():
    return generate_near_duplicates()


def test_similarity_classes_match_brute_force(spark, families):
    components = jaccard.similarity_classes(documents(spark, families).repartition(3))
    assert (
        collect_tuples(components, "doc_id", "n_shingles", "component_id")
        == brute_force_links(families, 75, 5)[0]
    )


def test_pairs_match_brute_force_with_custom_params_and_broadcast_disabled(
    spark, families
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows_equal(
            jaccard.find_similar_pairs(documents(spark, families), 0.6, 2),
            brute_force_links(families, 60, 2)[1],
        )


def test_link_counts_match_brute_force(spark, families):
    # Cover same-sized variants that are similar to each other, and ones that are similar only to their shared base text.
    long_base = generate_text("close", 60)
    short_base = generate_text("loose", 20)
    texts = [*families, short_base, *(f"{long_base} own{n // 2}" for n in range(7))]
    texts += [f"{short_base} a{n // 2} b c d" for n in range(5)]
    sets = [shingle_set(text, 5) for text in texts]
    expected = [
        (
            n,
            (
                sum(4 * len(left & right) >= 3 * len(left | right) for right in sets)
                - 1
                if left
                else 0
            ),
        )
        for n, left in enumerate(sets)
    ]
    assert (
        collect_tuples(
            jaccard.count_similar_documents(documents(spark, texts)),
            "doc_id",
            "n_links",
        )
        == expected
    )


def test_threshold_is_inclusive_for_very_long_texts(spark):
    words = [f"w{n}" for n in range(100_004)]
    texts = [" ".join(part) for part in (words, words[:75_004], words[25_001:])]
    assert collect_tuples(
        jaccard.similarity_classes(documents(spark, texts)), "doc_id", "component_id"
    ) == [(0, 0), (1, 0), (2, 2)]


def test_large_cluster_avoids_all_pairs_comparison(spark):
    base = generate_text("base", 300).split()
    texts = [
        " ".join([*base[: n % 300], f"own{n}", *base[n % 300 + 1 :]])
        for n in range(900)
    ]
    _, index = jaccard.index_corpus(documents(spark, texts), 0.75, 5, store)
    assert index.members.select("group_id").distinct().count() <= 300
    assert 899 <= index.verify(index.hub_pairs()).count() < 20 * len(texts)


def test_prunes_most_below_threshold_pairs_before_fetching_shingle_sets(spark):
    base = generate_text("template", 300).split()
    rng = random.Random(9)
    edit_positions = [rng.sample(range(300), 6) for _ in range(300)]
    texts = [
        " ".join(
            f"own{n}" if pos in positions else word for pos, word in enumerate(base)
        )
        for n, positions in enumerate(edit_positions)
    ]
    _, index = jaccard.index_corpus(documents(spark, texts), 0.75, 5, store)
    pairs = store(
        index.pairs_across(index.members.withColumn("class_id", col("set_id")))
    )
    candidate_count = shingles.filter_candidate_pairs(
        pairs, index.sketches, index.threshold
    ).count()
    assert (
        0
        < len(brute_force_links(texts, 75, 5)[1])
        == index.verify(pairs).count()
        <= candidate_count
        < pairs.count() / 4
    )


def test_deduplicate_keeps_one_row_per_component_with_duplicate_and_null_ids(spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 60)
    rows = [
        (5, text),
        (5, text),
        (7, text),
        (8, "short"),
        (8, other_text),
        (9, other_text),
        (None, text),
        (1, None),
        (2, None),
    ]
    docs = add_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows),
        "set_id",
        "component_id",
        "chosen",
        "n_rows",
    )
    deduplicated = jaccard.deduplicate_documents(docs)
    assert deduplicated.columns == docs.columns
    assert collect_tuples(deduplicated, "doc_id", "set_id") == [
        (doc_id, "theirs") for doc_id in (None, 1, 2, 5, 8)
    ]


def test_duplicate_id_keeps_text_whose_duplicates_were_dropped(spark):
    text = generate_text(1, 50)
    docs = make_df(
        spark, "doc_id bigint, text string", [(1, "A"), (1, text), (1, None), (2, text)]
    )
    assert collect_tuples(jaccard.deduplicate_documents(docs), "doc_id", "text") == [
        (1, text)
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard.deduplicate_documents(documents(spark, [])).collect() == []
    assert jaccard.count_similar_documents(documents(spark, [])).collect() == []


def test_near_duplicate_job_matches_reference_sql(spark, small):
    assert_job_matches_sql(spark, jobs.near_duplicate_classes, small)
