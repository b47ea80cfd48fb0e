import random
import re

import numpy as np
import pytest

from supplymart.llm import arrays, jobs, licenses
from supplymart.llm.license_templates import DEFAULT_TEMPLATES, Template
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_annotates_edge_cases,
    documents,
    collect_ordered,
    generate_text,
)
from tests.support import collect_tuples


def collect_license_notices(spark, texts, *scan_args):
    notices_per_doc = collect_ordered(
        licenses.scan(documents(spark, texts), *scan_args), "licenses"
    )
    return [
        [
            (
                notice["license"],
                text[notice["start"] : notice["end"]],
                notice["coverage"],
            )
            for notice in notices
        ]
        for text, notices in zip(texts, notices_per_doc)
    ]


def test_each_template_matches_only_its_own_license(spark):
    notices = [
        template.text.replace("[", "").replace("]", "").rstrip(".")
        for template in DEFAULT_TEMPLATES
    ]
    actual = collect_license_notices(
        spark,
        [
            f"😀 {generate_text(n, 30)}\n{notice}.\n{generate_text(-n, 30)}"
            for n, notice in enumerate(notices)
        ],
    )
    assert actual == [
        [(template.license, notice, 1)]
        for template, notice in zip(DEFAULT_TEMPLATES, notices)
    ]


def test_reports_coverage_for_edited_and_rewrapped_notice(spark):
    # Fictional license used only in this test.
    template = Template(
        "Tea",
        "anyone may brew share and sell this tea if they first warm the pot and credit the grower by name",
    )
    edited = "ANYONE may brew,\n# freely share and sell this coffee if they warm the pot and credit the grower by name"
    texts = [
        f"# {edited}.",
        "anyone may brew share and sell this tea",
        " ".join(reversed(template.text.split())),
    ]
    assert collect_license_notices(spark, texts, [template]) == [
        [("Tea", edited, 18 / 20)],
        [],
        [],
    ]


def test_handles_repeated_notices_unknown_licenses_and_long_text(spark):
    texts = [
        "All rights reserved. " * 3,
        "Licensed under the Tea License, version 2.0.",
        generate_text(1, 400_000) + " released under the mit license",
    ]
    assert collect_license_notices(spark, texts) == [
        [("All-Rights-Reserved", "All rights reserved", 1)] * 3,
        [],
        [("MIT", "released under the mit license", 1)],
    ]


def test_detects_license_with_inserted_clause(spark):
    license_words = DEFAULT_TEMPLATES[0].text.rstrip(".").split()
    # Fictional restriction used only in this test.
    clause = "but never on a ship that sails under no flag".split()
    texts = [
        " ".join([*license_words[:pos], *clause * repeats, *license_words[pos:]])
        for pos in (20, 45, 70)
        for repeats in (1, 3, 6)
    ]
    assert collect_license_notices(spark, texts) == [
        [("MIT", text, 1)] for text in texts
    ]


def test_handles_spdx_tags_alternate_phrasing_and_negation(spark):
    expected = {
        "// SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"],
        "Distributed under the terms of the MIT License": ["MIT"],
        "It is not licensed under the MIT License.": [],
        "This work is no longer licensed under the MIT License. All rights reserved.": [
            "All-Rights-Reserved"
        ],
        "Use it or not. Released under the ISC License": ["ISC"],
    }
    assert [
        [notice[0] for notice in notices]
        for notices in collect_license_notices(spark, list(expected))
    ] == list(expected.values())


def test_scan_agrees_with_full_alignment_against_all_templates(spark, tmp_path):
    rng, texts = random.Random(6), []
    for template in [*DEFAULT_TEMPLATES[:12] * 4, *DEFAULT_TEMPLATES[12::4]]:
        words = re.findall(r"\[.*?\]|[^\s\[]+", template.text)
        for _ in range(1 + len(words) // 15):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = generate_text(
                pos, rng.choice([0, 1, 2, len(words) // 2])
            ).split()
        texts.append(
            " ".join(
                [generate_text(len(texts), 5), *words, generate_text(-len(texts), 5)]
            )
        )
    patterns = list(map(licenses._Pattern.of, DEFAULT_TEMPLATES))
    expected = set()
    for doc_id, text in enumerate(texts):
        words, candidates = licenses._Words.of([text]).hashes.tolist(), []
        for pattern in (p for p in patterns if p.key_words <= set(words)):
            score, matched = licenses.align(pattern.words, words, 0, 1000)
            if len(matched) >= licenses.MIN_COVERAGE * len(
                pattern.words
            ) and pattern.has_key_phrases(matched):
                candidates.append(
                    (score + len(matched) - len(pattern.words), pattern.license)
                )
        expected |= {(doc_id, max(candidates)[1])} if candidates else set()
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = set(
        collect_tuples(
            jobs.license_notices(spark, str(tmp_path)).dropna(), "doc_id", "license"
        )
    )
    assert len(expected) > 50 and len(actual & expected) >= 0.95 * max(
        len(expected), len(actual)
    )


def test_wide_band_score_matches_full_alignment():
    rng = random.Random(8)
    for _ in range(300):
        first, second = (rng.choices("abc", k=rng.randint(1, 12)) for _ in range(2))
        dp = np.zeros((len(first) + 1, len(second) + 1))
        for i, j in np.ndindex(len(first), len(second)):
            dp[i + 1, j + 1] = max(
                0,
                dp[i, j] + (2 if first[i] == second[j] else -1),
                dp[i, j + 1] - 1,
                dp[i + 1, j] - 0.5,
            )
        score, matched = licenses.align(first, second, 0, 12)
        assert score == dp.max() and all(
            first[i] == second[j] for i, j in matched.items()
        )
        assert all(
            abs(j - i - 2) <= 1
            for i, j in licenses.align(first, second, 2, 1)[1].items()
        )


def test_winnowing_keeps_min_hash_per_window():
    words = arrays.mix64(np.arange(200))
    bounds = np.array([0, 200])
    ngram_hashes = arrays.hash_windows(words, bounds, licenses.NGRAM_WORDS)[0].tolist()
    assert set(licenses.winnow(words, bounds)[0].tolist()) == set(
        map(min, ngram_hashes, ngram_hashes[1:])
    )


def test_handles_edge_case_rows(spark):
    assert (
        collect_license_notices(spark, EDGE_CASE_TEXTS)
        == collect_license_notices(spark, EDGE_CASE_TEXTS, [])
        == [[]] * len(EDGE_CASE_TEXTS)
    )
    assert_annotates_edge_cases(spark, licenses.scan)
    with pytest.raises(ValueError, match="too short"):
        licenses.scan(documents(spark, []), [Template("Brief", "two words")])
