"""All names, numbers, addresses and credentials in these tests are synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from supplymart.llm import crf, jobs, pii, pii_examples
from supplymart.llm.pii_sentences import unmark
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_annotates_edge_cases,
    documents,
    collect_ordered,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.unseen_sentences import HELD_OUT_SENTENCES
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.fit(pii_examples.build_seed_examples(spark))


def reference_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value):
        return (
            sum(
                [digit, 2 * digit - 9 * (digit > 4)][i % 2]
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_pattern_spans_match_reference_regexes():
    rng, seen_kinds = random.Random(9), set()
    fragments = [
        "a",
        "_",
        "@b.c",
        "@",
        ".",
        ".1",
        ".0025",
        "256",
        "4111",
        "1111 1111",
        "+1",
        " ",
        "-",
        "(",
        "é",
        "٣",
        "\n",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=12))
        assert pii.find_pattern_spans(text) == reference_spans(text)
        seen_kinds |= {span[0] for span in reference_spans(text)}
    assert seen_kinds == set(pii.PATTERN_KINDS)
    assert pii.find_pattern_spans("a" * 500_000 + "@ " + "1" * 500_000 + ".1.1.1") == []


def test_viterbi_and_gradients_match_brute_force():
    rng = np.random.default_rng(1)
    sequences = crf.TokenSequences(
        [["a"], ["a", "b"], ["unseen"]],
        rng.integers(0, 3, 10),
        np.array([0, 1, 1, 6, 10]),
    )
    model = crf.ChainField(
        {"a": 0, "b": 1, "edge": 2}, rng.normal(size=(5, 3, 3)), rng.normal(size=(4, 3))
    )
    labels = rng.integers(0, 3, 10)

    def iter_path_scores():
        for emissions in filter(
            len, np.split(model.emissions(sequences), sequences.bounds[1:-1])
        ):
            paths = product(range(3), repeat=len(emissions))
            yield {
                path: (
                    emissions[range(len(path)), path]
                    + model.transitions[(-1, *path[:-1]), path]
                ).sum()
                for path in paths
            }

    def brute_force_log_likelihood():
        gold_paths = filter(len, np.split(labels, sequences.bounds[1:-1]))
        return sum(
            scores[tuple(gold_path)] - np.logaddexp.reduce(list(scores.values()))
            for scores, gold_path in zip(iter_path_scores(), gold_paths)
        )

    assert model.decode(sequences).tolist() == [
        label for scores in iter_path_scores() for label in max(scores, key=scores.get)
    ]
    log_likelihood, *gradients = model.log_likelihood(sequences, labels)
    assert log_likelihood == pytest.approx(brute_force_log_likelihood())
    for params, gradient in zip((model.weights, model.transitions), gradients):
        for index in np.ndindex(params.shape):
            baseline = brute_force_log_likelihood()
            params[index] += 1e-3
            assert (brute_force_log_likelihood() - baseline) / 1e-3 == pytest.approx(
                gradient[index], abs=0.01
            )
            params[index] -= 1e-3


def reference_viterbi(emissions, transitions):
    scores = transitions[-1] + emissions[0]
    backpointers = []
    for emission in emissions[1:]:
        candidate_scores = scores[:, None] + transitions[:-1]
        backpointers.append(candidate_scores.argmax(axis=0))
        scores = candidate_scores.max(axis=0) + emission
    labels = [scores.argmax()]
    for pointers in reversed(backpointers):
        labels.append(pointers[labels[-1]])
    return labels[::-1]


@pytest.mark.parametrize("stickiness", [0, 6, 200])
def test_chunked_decoding_matches_full_viterbi(monkeypatch, stickiness):
    monkeypatch.setattr(crf, "PIECE_TOKENS", 8)
    rng = np.random.default_rng(2)
    bounds = np.cumsum([0, 7, 8, 0, 9, 16, 1, 300])
    sequences = crf.TokenSequences(
        [[str(token_type)] for token_type in range(50)],
        rng.integers(0, 50, bounds[-1]),
        bounds,
    )
    # High self-transition scores make a token's label depend on tokens many chunks away.
    transitions = rng.normal(size=(5, 4)) + stickiness * np.eye(5, 4)
    model = crf.ChainField(
        {str(token_type): token_type for token_type in range(50)},
        rng.normal(size=(5, 50, 4)),
        transitions,
    )
    sequence_emissions = filter(len, np.split(model.emissions(sequences), bounds[1:-1]))
    assert model.decode(sequences).tolist() == [
        label
        for emissions in sequence_emissions
        for label in reference_viterbi(emissions, transitions)
    ]


def test_decoding_preserves_small_score_margin_at_end_of_long_sequence():
    weights = np.zeros((5, 2, 2))
    weights[crf.CONTEXT_OFFSETS.index(0)] = [[30, 0], [30, 30.01]]
    model = crf.ChainField({"plain": 0, "doubtful": 1}, weights, np.zeros((3, 2)))
    codes = np.append(np.zeros(300_000, np.int64), 1)
    labels = model.decode(
        crf.TokenSequences([["plain"], ["doubtful"]], codes, np.array([0, len(codes)]))
    )
    assert np.array_equal(labels, codes)


def test_precision_and_recall_on_held_out_synthetic_examples(tagger):
    examples = pii_examples.generate_synthetic_examples(1_500, seed=1)
    predicted = set(tagger.tag(pa.array([text for text, _ in examples])))
    expected = {
        (index, span) for index, (_, spans) in enumerate(examples) for span in spans
    }
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_precision_and_recall_on_independently_written_sentences(tagger):
    examples = list(map(unmark, HELD_OUT_SENTENCES))
    predicted = set(tagger.tag(pa.array([text for text, _ in examples])))
    expected = {
        (index, span) for index, (_, spans) in enumerate(examples) for span in spans
    }
    assert len(predicted & expected) >= max(0.9 * len(predicted), 0.75 * len(expected))


def test_redacts_pattern_and_tagger_spans(spark, tagger):
    expected_redactions = {
        "😀 Ask Dr. Ada Quill, of 12 Mill Road, today.": "😀 Ask Dr. [NAME], of [ADDRESS], today.",
        "write to ada@mail.example or ring (555) 010-2345.": "write to [EMAIL] or ring [CONTACT].",
        'set token = "0f3a9c41d27be85560a1" on 192.0.2.7': 'set token = "[SECRET]" on [IP]',
        "it was\npaid 4111 1111 1111 1111": "it was\npaid [CARD]",
        generate_text(1, 100_000).replace("\n", " ")
        + " +44 20 7946 0000": generate_text(1, 100_000).replace("\n", " ")
        + " [PHONE]",
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "Apache License, Version 2.0. Costs $12.50 in 2026.",
        "Ann. Ben. Of, Of, Of, Of, Of, at at at at at",
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [*expected_redactions, *clean_texts]), "pii"
    )
    redacted_df = pii.redact(docs_df, tagger)
    assert redacted_df.columns == docs_df.columns and set(
        collect_ordered(redacted_df, "pii")
    ) == {"theirs"}
    assert collect_ordered(redacted_df, "text") == [
        *expected_redactions.values(),
        *clean_texts,
    ]


def test_handles_edge_case_rows(spark, tagger):
    assert_annotates_edge_cases(spark, lambda docs_df: pii.find(docs_df, tagger))


@pytest.mark.parametrize("examples", [[], [(None, None), ("plain words", [])]])
def test_redacts_only_pattern_matches_without_training_spans(spark, examples):
    empty_tagger = pii.fit(spark.createDataFrame(examples, pii_examples.EXAMPLE_SCHEMA))
    assert collect_ordered(
        pii.redact(documents(spark, ["Mr. Quill a@b.example"]), empty_tagger), "text"
    ) == ["Mr. Quill [EMAIL]"]


def test_pii_job_matches_reference_spans(spark, small):
    spans_df = jobs.personal_data_spans(spark, small).join(
        jobs.read_documents(spark, small), "doc_id"
    )
    for text, digest, spans, *counts in collect_tuples(
        spans_df, "text", "base_sha256", "spans", "n_email", "n_ip", "n_card", "n_phone"
    ):
        pattern_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(text)
        )
        assert digest == hashlib.sha256(
            pattern_spans.encode()
        ).hexdigest() and spans.startswith(pattern_spans)
        assert counts == [pattern_spans.count(f"{kind}:") for kind in pii.PATTERN_KINDS]
        assert ("secret" in spans) == bool(re.search("AKIA|password=|token = ", text))
        assert not spans or re.search("[0-9@]|AKIA", text)
