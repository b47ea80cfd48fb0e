import random

import pytest
from pyspark.sql.functions import col, xxhash64

from supplymart.llm import fingerprints
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_annotates_edge_cases,
    documents,
    collect_ordered,
)
from tests.support import evaluate_on_texts, get_final_plan, make_df


def make_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def versions(spark, pairs):
    return make_df(
        spark,
        "doc_id bigint, old string, new string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )


def test_compare_versions_recovers_exact_paragraph_diff(spark):
    rng = random.Random(3)
    pairs = [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS]
    for size in [*range(1, 60), 300, 5_000]:
        pairs.append(
            tuple(
                make_paragraphs(rng.choices(range(2 * size), k=size)) for _ in range(2)
            )
        )
    old_digests, new_digests = (
        fingerprints.paragraph_digests(col(name)) for name in ("old", "new")
    )
    diff_df = fingerprints.compare_versions(versions(spark, pairs), "old", "new")
    for row in diff_df.select(
        "doc_id", "change.*", old_digests.alias("before"), new_digests.alias("after")
    ).collect():
        assert row.removed == sorted(set(row.before) - set(row.after))
        assert row.added == sorted(set(row.after) - set(row.before))
        before, after = (
            set((text or "").replace("\r\n", "\n").split("\n")) - {""}
            for text in pairs[row.doc_id]
        )
        assert row.likeness == pytest.approx(
            len(before & after) / len(before | after) if before | after else 1
        )
        assert (row.old_fingerprint == row.new_fingerprint) == (before == after)


def test_width_scales_with_diff_size_not_text_length(spark):
    pairs = [
        (make_paragraphs(range(20_000)), make_paragraphs(range(2, 20_001))),
        (make_paragraphs(range(100)), ""),
    ]
    diff_df = fingerprints.compare_versions(versions(spark, pairs), "old", "new")
    small_edit, rewrite = collect_ordered(diff_df, "change")
    assert (
        small_edit["width"],
        len(small_edit["removed"]),
        len(small_edit["added"]),
    ) == (fingerprints.DEFAULT_WIDTH, 2, 1)
    assert small_edit["old_fingerprint"].count("/") == 3 * fingerprints.DEFAULT_WIDTH
    assert (
        rewrite["width"] > fingerprints.DEFAULT_WIDTH and len(rewrite["removed"]) == 100
    )
    assert not any(node in get_final_plan(diff_df) for node in ("Python", "Exchange"))


def test_compares_stored_fingerprints_without_source_text(spark):
    docs = documents(
        spark, [make_paragraphs(range(500)), make_paragraphs(range(1, 503)), None]
    )
    original, edited, empty = collect_ordered(
        fingerprints.fingerprint(docs), "fingerprint"
    )
    pairs = [
        (original, edited),
        (original, empty),
        (empty, empty),
        (original, None),
        (original, "32"),
    ]
    small_diff, large_diff, no_diff, *invalid = collect_ordered(
        fingerprints.compare_fingerprints(versions(spark, pairs), "old", "new"),
        "change",
    )
    assert (
        small_diff["removed"] == evaluate_on_texts(spark, ["paragraph 0"], xxhash64)
        and small_diff["likeness"] == 499 / 503
    )
    assert (large_diff["likeness"], no_diff["likeness"], invalid) == (
        None,
        1,
        [None, None],
    )


def test_handles_edge_case_rows(spark):
    assert_annotates_edge_cases(spark, fingerprints.fingerprint)
    assert_annotates_edge_cases(
        spark, lambda docs: fingerprints.compare_versions(docs, "text", "text")
    )
