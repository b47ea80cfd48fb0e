from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from supplymart.llm import jobs, language
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_annotates_edge_cases,
    documents,
    collect_ordered,
    generate_text,
)
from tests.support import make_df

# Synthetic languages, distinguished by their alphabets.
ALPHABETS = {
    "lat": "aeinrst",
    "nor": "åøeknst",
    "cyr": "аеинрст",
    "han": "的一是不了人我",
}
SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (generate_text(n, 100, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(10)
    ]
    return language.fit(
        make_df(
            spark, SCHEMA, [*rows, (None, "lat"), ("123", "digits"), ("text", None)]
        ).repartition(3)
    )


def test_encode_texts_matches_brute_force_trigram_encoding():
    def encode_letter(character):
        return 1 - 2 * np.unpackbits(
            language.encode_letters(np.array([ord(character)]), 256).view(np.uint8)
        ).astype(int)

    def brute_force_encode(text):
        normalized = (
            " "
            + " ".join(
                "".join(c.lower()[0] if c.isalpha() else " " for c in text).split()
            )
            + " "
        )
        trigram_counts = Counter(zip(normalized, normalized[1:], normalized[2:]))
        trigram_vectors = (
            round(n**0.5)
            * np.roll(encode_letter(a), 128)
            * np.roll(encode_letter(b), 64)
            * encode_letter(c)
            for (a, b, c), n in trigram_counts.items()
        )
        return sum(trigram_vectors, np.zeros(256))

    texts = [*EDGE_CASE_TEXTS[1:], "The the, THE 42 end", generate_text(1, 400)]
    assert (
        language.encode_texts(texts, 256)
        == [brute_force_encode(text) for text in texts]
    ).all()


def test_detects_language_of_unseen_texts_across_scripts(spark, profiles):
    texts = [
        generate_text("new", 12, alphabet).upper() for alphabet in ALPHABETS.values()
    ]
    cyrillic_with_latin_prefix = (
        generate_text(1, 200, ALPHABETS["lat"])
        + " "
        + generate_text(2, 200_000, ALPHABETS["cyr"])
    )
    predictions = language.detect_language(
        documents(spark, [*texts, cyrillic_with_latin_prefix, None, "", "12 + 3 😀"]),
        profiles,
    )
    assert profiles.languages == sorted(ALPHABETS)
    assert collect_ordered(predictions, "lang_pred") == [
        *ALPHABETS,
        "cyr",
        "und",
        "und",
        "und",
    ]
    assert [0 < score <= 1 for score in collect_ordered(predictions, "score")] == [
        True
    ] * 5 + [False] * 3


@pytest.mark.parametrize(
    ("rows", "expected"), [([("same", "b"), ("same", "a")], "a"), ([], "und")]
)
def test_handles_ties_and_empty_training_data(spark, rows, expected):
    assert (
        language.detect_language(
            documents(spark, ["same"]), language.fit(make_df(spark, SCHEMA, rows))
        )
        .first()
        .lang_pred
        == expected
    )


def test_handles_edge_case_rows(spark, profiles):
    assert_annotates_edge_cases(
        spark, lambda docs: language.detect_language(docs, profiles)
    )


def test_held_out_accuracy(spark, small):
    held_out = (
        jobs.document_languages(spark, small)
        .filter("held_out")
        .join(jobs.read_documents(spark, small), "doc_id")
    )
    assert held_out.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98


def test_job_predicts_nearest_prototype_without_label_leakage(spark, tiny, tmp_path):
    docs = jobs.read_documents(spark, tiny)
    texts = collect_ordered(docs, "text")
    labels = np.array(collect_ordered(docs, "lang"))
    masked_label = expr("IF(crc32(string(doc_id)) % 4 = 2, 'wrong', lang)")
    docs.withColumn("lang", masked_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = jobs.document_languages(spark, str(tmp_path)).checkpoint()

    vectors = language.encode_texts(texts, language.DIMENSIONS).astype(float)
    languages = np.unique(labels)
    train_mask = ~np.array(collect_ordered(predictions, "held_out"))
    prototypes = np.array(
        [vectors[train_mask & (labels == lang)].sum(axis=0) for lang in languages]
    )
    nearest = (vectors @ prototypes.T / np.linalg.norm(prototypes, axis=1)).argmax(
        axis=1
    )
    assert (
        collect_ordered(predictions, "lang_pred")
        == np.where(vectors.any(axis=1), languages[nearest], "und").tolist()
    )
