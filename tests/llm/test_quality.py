import random
import re
from collections import Counter

import numpy as np
import pytest

from supplymart.llm import jobs, quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_annotates_edge_cases,
    documents,
    collect_ordered,
    generate_text,
)
from tests.support import make_df, collect_tuples

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def brute_force_metrics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(8)
        }
    )
    symbols = re.findall("[#*$%&|<>]", text)
    counts = (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return *counts, len(words) < 20 or 100 * n_repeat_words > 30 * len(words)


def generate_text_with_stop_words(seed, n_words=200):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(["the", "of", "and", word, word, word, word])
        for word in generate_text(seed, n_words).split()
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(6)
    texts = [
        "".join(
            rng.choices(["a ", "a ", "a\n", "b\t", "é|", "\n \n", " ", "<#>\r"], k=n)
        )
        for n in range(150)
    ]
    text_at_threshold = " ".join(["x"] * 9 + [f"w{n}" for n in range(21)])
    texts += [
        *EDGE_CASE_TEXTS,
        text_at_threshold,
        "x " + text_at_threshold,
        generate_text(1, 19),
        generate_text(1, 20),
        generate_text(2, 200_000) + "\n" + generate_text(2, 50),
    ]
    quality_df = quality.assess_quality(documents(spark, texts), {})
    expected = [(n, *brute_force_metrics(text or "")) for n, text in enumerate(texts)]
    assert collect_tuples(quality_df, "doc_id", *METRIC_COLUMNS, "kept") == [
        (*row, not row[-1]) for row in expected
    ]


def test_jensen_shannon_distance_matches_known_values():
    distances = quality.jensen_shannon(
        np.array([[4, 0], [0, 3], [1, 1]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])


def test_histogram_filters_reject_outliers_that_meet_minimum_length(spark):
    corpus = [(generate_text_with_stop_words(n), "en") for n in range(30)] + [
        ("$$$ " * 100_000, "en"),
        (None, "en"),
        ("zz", None),
        (" ", "de"),
    ]
    profiles = quality.fit_reference_profiles(
        make_df(spark, "text string, lang string", corpus), common_words=3
    )
    assert list(profiles) == ["en"] and sorted(profiles["en"].common_words) == [
        "and",
        "of",
        "the",
    ]
    keywords = " ".join(generate_text(0, 200).split())
    texts = [
        generate_text_with_stop_words(99),
        generate_text_with_stop_words(99).upper(),
        keywords,
        " ".join(keywords.split()[:25]),
    ]
    quality_df = quality.assess_quality(documents(spark, texts), profiles)
    assert collect_ordered(quality_df, "kept") == [True, False, False, True]
    assert [
        distance and distance > 0.3
        for distance in collect_ordered(quality_df, "word_distance")
    ] == [False, False, True, None]
    assert_annotates_edge_cases(
        spark, lambda docs_df: quality.assess_quality(docs_df, profiles)
    )


def test_empty_input_produces_no_reference_profiles(spark):
    assert (
        quality.fit_reference_profiles(make_df(spark, "text string, lang string", []))
        == {}
    )


def test_quality_job_matches_brute_force_and_labels(spark, small):
    quality_df = jobs.quality_verdicts(spark, small)
    texts = collect_tuples(jobs.read_documents(spark, small), "doc_id", "text")
    assert collect_tuples(quality_df, "doc_id", *METRIC_COLUMNS) == [
        (doc_id, *brute_force_metrics(text or "")) for doc_id, text in texts
    ]
    labeled_df = quality_df.filter("NOT base_failed").join(
        jobs.read_labels(spark, small), "doc_id"
    )
    pass_rates = dict(
        labeled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1
