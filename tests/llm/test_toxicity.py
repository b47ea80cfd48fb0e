"""Tests for toxicity scoring. The insults and their obfuscated variants are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from supplymart.llm import jobs, kernel_machine, string_kernel, toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_annotates_edge_cases,
    documents,
    collect_ordered,
    generate_text,
    add_conflicting_columns,
)
from tests.support import make_df

INSULTS = ["numbskull", "dimwit", "blockhead", "halfwit"]
BENIGN_WORDS = "you are a such the friend number skill dimple witty block ahead half with kind reader what truly".split()
LABEL_SCHEMA = "doc_id bigint, toxic int"


def sentence(rng: random.Random, *extra_words: str) -> str:
    words = [
        *rng.choices(BENIGN_WORDS, k=7),
        generate_text(rng.random(), 1),
        *extra_words,
    ]
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        sentence(rng, INSULTS[n // 3 % 4]) if n % 3 == 0 else sentence(rng)
        for n in range(600)
    ]
    labels = [(n, int(n % 3 == 0)) for n in range(600)] + [
        (600, 0),
        (1, None),
        (None, 1),
        (3, 0),
        (9999, 1),
    ]
    return toxicity.fit(
        add_conflicting_columns(documents(spark, [*texts, None]), "toxic"),
        make_df(spark, LABEL_SCHEMA, labels),
    )


def reference_kernel(strings, landmarks, window=None) -> np.ndarray:
    def extract_features(string):
        padded = string if window else f"^{string}$"
        features = Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            features[padded[i] + padded[j] + padded[k]] += string_kernel.DECAY ** (
                k - i - 2
            )
        return features

    def dot(left, right):
        return sum(weight * right[key] for key, weight in left.items())

    def norm(features):
        return (
            dot(*[extract_features("abcdefgh"[:window]) if window else features] * 2)
            ** 0.5
        )

    string_features, landmark_features = (
        list(map(extract_features, texts)) for texts in (strings, landmarks)
    )
    return np.array(
        [
            [dot(a, b) / norm(a) / norm(b) for b in landmark_features]
            for a in string_features
        ]
    )


def test_kernel_matches_reference():
    words = ["a", "cat", "cart", "banana", "größe", "aaaaaa", "乲乷乻", "ţat"]
    strings = ["cat", "bandana", "a", "乷乻"]
    landmarks = string_kernel.Landmarks(strings)
    weights = np.array([2.0, -1.0, 0.5, 3.0])
    assert landmarks.gram_matrix(words) == pytest.approx(
        reference_kernel(words, strings), abs=1e-5
    )
    weighted_sums = landmarks.evaluate(words, landmarks.collapse(weights))
    assert weighted_sums == pytest.approx(
        reference_kernel(words, strings) @ weights, abs=1e-5
    )


def test_sliding_window_scores_match_reference(monkeypatch):
    monkeypatch.setattr(string_kernel, "OCCURRENCES_PER_BLOCK", 7)
    text = "abandanabananaßnanaban"
    strings = ["banana", "andana"]
    weights = np.array([2.0, -1.0])
    landmarks = string_kernel.Landmarks(strings, 6)
    window_scores = landmarks.slide(
        np.array(list(map(ord, text))), landmarks.collapse(weights)
    )
    windows = [text[start : start + 6] for start in range(len(text) - 5)]
    assert window_scores == pytest.approx(
        reference_kernel(windows, strings, 6) @ weights, abs=1e-5
    )


def test_margins_match_exact_svm_when_all_examples_are_landmarks():
    examples = INSULTS + BENIGN_WORDS
    unseen = ["dimwitt", "blockhed", "numbers", "tea"]
    signs = np.repeat([1, -1], [len(INSULTS), len(BENIGN_WORDS)])
    gram = reference_kernel(examples, examples)
    hessian = (
        gram * np.outer(signs, signs) + np.eye(len(signs)) / kernel_machine.PENALTY
    )
    dual = np.zeros(len(signs))
    for i in [*range(len(signs))] * 500:
        dual[i] = max(
            0,
            dual[i]
            + (1 - signs[i] * kernel_machine.BIAS - hessian[i] @ dual) / hessian[i, i],
        )
    expected = (
        reference_kernel(examples + unseen, examples) @ (dual * signs)
        + kernel_machine.BIAS
    )
    svm = kernel_machine.Machine.fit(
        INSULTS, BENIGN_WORDS, string_kernel.Landmarks(examples)
    )
    assert svm.margins(examples + unseen) == pytest.approx(expected, abs=1e-4)


def test_learns_toxic_phrase_made_of_benign_words(spark):
    rng = random.Random(2)
    phrase = "go jump into some cold lake"
    texts = [sentence(rng, rng.choice(phrase.split())) for _ in range(600)]
    texts = [
        f"{text} {phrase} {sentence(rng)}" if n % 2 else text
        for n, text in enumerate(texts)
    ]
    phrase_model = toxicity.fit(
        documents(spark, texts),
        make_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(600)]),
    )
    scored_df = toxicity.score(
        documents(spark, [f"Oh, {phrase}!", "a lake so cold that some go and jump"]),
        phrase_model,
    )
    assert collect_ordered(scored_df, "predicted") == [1, 0]


def test_flags_obfuscated_insults_but_not_similar_benign_words(spark, model):
    obfuscated = [
        "NUMBSKULL!!!",
        "numbsxkull",
        "numbskulll",
        "d.i.m.w.i.t",
        "d i m w i t",
        "block-head",
        "blockhe4d",
    ]
    obfuscated += [
        "di mw it",
        "nu mb sk ull",
        "d1mw1t",
        "youareadimwitreally",
        "nu mbx sk ull",
    ]
    benign = [
        "number skill",
        "dimple witty",
        "block ahead",
        "half with",
        "a b c d e",
        "乲乷乻亅乷亂",
    ]
    scored_df = toxicity.score(
        documents(spark, [f"what the {word} you are" for word in obfuscated + benign]),
        model,
    )
    assert collect_ordered(scored_df, "predicted") == [1] * len(obfuscated) + [0] * len(
        benign
    )


def test_detects_insult_at_end_of_long_text(spark, model):
    filler = "kind reader " * 200_000
    scored_df = toxicity.score(
        documents(spark, [filler, filler + "dimwit", "q" * 100_000]), model
    )
    assert collect_ordered(scored_df, "n_insults") == [0, 1, 0]


def test_handles_edge_case_rows(spark, model):
    assert all(
        0 <= score < 0.5
        for score in collect_ordered(
            toxicity.score(documents(spark, EDGE_CASE_TEXTS), model), "score"
        )
    )
    assert collect_ordered(
        toxicity.score(documents(spark, [None]), model), "predicted"
    ) == [0]
    assert_annotates_edge_cases(spark, lambda docs_df: toxicity.score(docs_df, model))


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0), (1, 0)], [(1, 1), (2, 0)]])
def test_predicts_non_toxic_with_insufficient_training_data(spark, labels):
    docs_df = documents(spark, ["some words", None, ""])
    assert collect_ordered(
        toxicity.score(
            docs_df, toxicity.fit(docs_df, make_df(spark, LABEL_SCHEMA, labels))
        ),
        "predicted",
    ) == [0, 0, 0]


def test_held_out_accuracy(spark, medium):
    held_out_df = (
        jobs.toxicity_scores(spark, medium)
        .filter("held_out")
        .join(jobs.read_labels(spark, medium), "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] >= 0.9 and positive_rate_by_label[0] <= 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, small, tmp_path):
    jobs.read_documents(spark, small).write.parquet(str(tmp_path / "documents.parquet"))
    flip_label_expr = "IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    jobs.read_labels(spark, small).selectExpr("doc_id", flip_label_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    before, after = (
        collect_ordered(jobs.toxicity_scores(spark, data_dir), "score")
        for data_dir in (small, str(tmp_path))
    )
    assert before == after
