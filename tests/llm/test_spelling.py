"""All words and misspellings in these tests are synthetic."""

import random
from itertools import product

import pytest

from supplymart.llm import single_edits, spelling
from supplymart.workspace import store
from tests.llm.support import EDGE_CASE_TEXTS, documents, add_conflicting_columns
from tests.support import assert_rows_equal, make_df, collect_tuples

WORD_COUNT_SCHEMA = "word string, n bigint"


def is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(shorter) + 1 == len(longer) and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force_corrections(counts: dict[str, int]) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    best_neighbors = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbors.items()
        if candidates
    }
    corrections = {
        word: other
        for word, other in best_neighbors.items()
        if counts[other] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    ]


@pytest.mark.parametrize("tile_cells", [single_edits.TILE_CELLS, 1])
def test_variant_groups_match_brute_force_regardless_of_tile_size(spark, tile_cells):
    rng = random.Random(3)
    words = {"".join(rng.choices("aab😀", k=rng.randint(1, 9))) for _ in range(1500)}
    words |= {
        f"ware{letter}{extra_char}house"
        for letter in "bcdfghjklmnpÿÀ"
        for extra_char in ("", "h", "x")
    }
    counts = {word: rng.choice([2, 2, 3, 20, 30, 200, 2000]) for word in sorted(words)}
    variants_df = spelling.group_variants(
        make_df(spark, WORD_COUNT_SCHEMA, counts.items()), tile_cells=tile_cells
    )
    assert_rows_equal(variants_df, brute_force_corrections(counts))


def test_tie_breaking_frequency_ratio_and_correction_chains(spark):
    chain = [("abcdefghijkl"[: 7 + step], 2 * 10**step) for step in range(6)]
    rows = [
        *chain,
        ("deliver", 2),
        ("delivér", 20),
        ("delivers", 20),
        ("freight", 19),
        ("fright", 2),
        ("frieght", 2),
    ]
    rows_by_word = {
        row[0]: row[1:]
        for row in collect_tuples(
            spelling.group_variants(make_df(spark, WORD_COUNT_SCHEMA, rows))
        )
    }
    assert rows_by_word["abcdefg"] == ("abcdefgh", "abcdefghijkl", 2, 1, 20)
    assert rows_by_word["abcdefghijkl"] == (None, "abcdefghijkl", 200_000, 1, None)
    assert rows_by_word["deliver"] == ("delivers", "delivers", 2, 2, 20)
    assert rows_by_word["fright"] == (None, "fright", 2, 2, None)
    assert rows_by_word["frieght"] == (None, "frieght", 2, 1, None)


def test_avoids_all_pairs_comparison_for_shared_prefix_and_suffix(spark):
    words = [
        (f"interna{''.join(middle)}ization", 2) for middle in product("abcd", repeat=7)
    ]
    tiles_df = single_edits._build_tiles(
        single_edits._assign_buckets(
            make_df(spark, WORD_COUNT_SCHEMA, words), store, single_edits.TILE_CELLS
        )
    )
    max_tile_size, n_comparisons = tiles_df.selectExpr(
        "max(size(members))", "sum(size(members) * size(members))"
    ).first()
    assert max_tile_size <= 100 and n_comparisons < 100 * len(words)


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    text = "WAREHOUSE warehouse,Warehouse9 ÉCLAIRS Éclairs éclairs shorty shorty straßenbahn-straßenbahn oncemore"
    docs_df = add_conflicting_columns(
        documents(spark, [text, *EDGE_CASE_TEXTS]), "word", "n"
    )
    word_counts_df = spelling.count_words(spelling.extract_words(docs_df))
    assert collect_tuples(word_counts_df) == [
        ("straßenbahn", 2),
        ("warehouse", 3),
        ("Éclairs", 2),
    ]


def test_compares_long_words_without_truncation(spark):
    long_word = "ab" * 50_000
    docs_df = documents(
        spark,
        [
            f"{long_word} " * 20,
            f"{long_word}c {long_word}c",
            f"c{long_word}c c{long_word}c",
        ],
    )
    variants_df = spelling.group_variants(
        spelling.count_words(spelling.extract_words(docs_df))
    )
    assert collect_tuples(
        variants_df.selectExpr("length(word)", "length(root)", "n_near")
    ) == [(100_000, 100_000, 1), (100_001, 100_000, 2), (100_002, 100_002, 1)]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, 5),
        ("", 5),
        ("cart", None),
        ("cat", 0),
        ("car", 15),
        ("car", 5),
        ("care", 2),
    ]
    vocabulary_df = add_conflicting_columns(
        make_df(spark, WORD_COUNT_SCHEMA, rows), "form", "root", "base"
    )
    assert_rows_equal(
        spelling.group_variants(vocabulary_df),
        [("car", None, "car", 20, 1, None), ("care", "car", "car", 2, 1, 20)],
    )
    assert spelling.group_variants(vocabulary_df.limit(0)).collect() == []
