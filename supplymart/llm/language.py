"""Language identification with hyperdimensional vectors (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random bipolar (+1/-1) vector. An n-gram is encoded by binding (multiplying) its letter
vectors, each rotated by its position. N-gram vectors are bundled (summed) into a text vector, and text vectors into
a language prototype. A text is assigned to the prototype with the highest cosine similarity.

Letter vectors are derived from code points, so any script works and there is no vocabulary to build or broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from supplymart.llm import arrays, tasks

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 1_000
NGRAM = 3
NGRAMS_PER_BLOCK = 512
TEXTS_PER_BLOCK = 2_000
CODE_POINT_BITS = 21
SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """Alphabetically sorted ``languages`` and their ``prototypes``, one unit-length row per language."""

    languages: list[str]
    prototypes: np.ndarray


def fit(
    docs: DataFrame, dimensions: int = DIMENSIONS, max_languages: int = MAX_LANGUAGES
) -> LanguageProfiles:
    """Fit one prototype per ``lang`` from the full text of its rows.

    Rows with a null language or no letters are ignored, and duplicate rows count each time. Each task emits only
    one vector per language. Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    if dimensions < 64 or dimensions % 64:
        raise ValueError("The number of dimensions must be a multiple of 64")
    tasks.prepare_session(docs.sparkSession)
    labelled_df = docs.filter("lang IS NOT NULL").select(
        tasks.text_or_empty(), col("lang").cast("string")
    )
    if labelled_df.select("lang").distinct().count() > max_languages:
        raise ValueError(f"The lang column has more than {max_languages} values")

    def sum_vectors_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for texts, langs in tasks.iter_slices(batch["text"], batch["lang"]):
                langs = langs.dictionary_encode()
                vectors = encode_texts(
                    arrays.strings(texts), dimensions, langs.indices.to_numpy()
                )
                for lang, vector in zip(
                    langs.dictionary.to_pylist(), vectors.astype(np.int64)
                ):
                    sums[lang] = sums.get(lang, 0) + vector
        if sums:
            yield pa.record_batch({"lang": list(sums), "vector": list(sums.values())})

    partial_df = labelled_df.mapInArrow(
        sum_vectors_by_language, "lang string, vector array<bigint>"
    )
    sums_df = (
        partial_df.select("lang", posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("value"))
    )
    table = sums_df.toArrow().sort_by([("lang", "ascending"), ("pos", "ascending")])
    vectors = table["value"].to_numpy().astype(float).reshape(-1, dimensions)
    nonzero = np.flatnonzero(vectors.any(axis=1))
    languages = table["lang"].take(nonzero * dimensions).to_pylist()
    return LanguageProfiles(
        languages,
        vectors[nonzero] / np.linalg.norm(vectors[nonzero], axis=1, keepdims=True),
    )


def detect_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, the prediction's cosine similarity clipped to [0, 1].

    Reads the full text and no other column. Returns ``und`` and 0 for texts that are null or have no letters, and
    for all texts if ``profiles`` has no languages. Ties are broken alphabetically. All rows are preserved.
    """
    labels = np.array([*profiles.languages, UNDETERMINED], object)

    def predict_batch(texts: pa.Array) -> dict:
        best = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        for start in range(0, len(texts) if profiles.languages else 0, TEXTS_PER_BLOCK):
            vectors = encode_texts(
                arrays.strings(texts[start : start + TEXTS_PER_BLOCK]),
                profiles.prototypes.shape[1],
            )
            vectors = vectors.astype(float)
            norms = np.linalg.norm(vectors, axis=1)
            nonzero = np.flatnonzero(norms)
            cosines = (vectors @ profiles.prototypes.T)[nonzero] / norms[nonzero, None]
            best[start + nonzero], scores[start + nonzero] = cosines.round(9).argmax(
                axis=1
            ), cosines.max(axis=1)
        return {"lang_pred": labels[best], "score": scores.clip(0, 1).round(6)}

    return tasks.annotate(docs, predict_batch, "lang_pred string, score double")


def encode_texts(
    texts: list[str], dimensions: int, group_ids: np.ndarray | None = None
) -> np.ndarray:
    """Return one vector per text, or one per group if zero-based ``group_ids`` are given.

    Each n-gram is weighted by the rounded square root of its count in a text, so a repeated word cannot dominate.
    """
    ngrams, text_ids = _extract_ngrams(texts)
    encoded = pa.array(ngrams).dictionary_encode()
    keys, counts = np.unique(
        encoded.indices.to_numpy().astype(np.int64) * len(texts) + text_ids,
        return_counts=True,
    )
    (columns, rows), weights = np.divmod(keys, len(texts)), np.sqrt(
        counts
    ).round().astype(np.float32)
    group_ids = np.arange(len(texts)) if group_ids is None else group_ids
    rows = group_ids[rows]
    unique_ngrams = encoded.dictionary.to_numpy()
    vectors = np.zeros((group_ids.max() + 1, dimensions), np.float32)
    for start in range(0, len(unique_ngrams), NGRAMS_PER_BLOCK):
        # N-grams are indexed by first occurrence, so a block of rare n-grams affects only a few texts.
        block = encode_ngrams(
            unique_ngrams[start : start + NGRAMS_PER_BLOCK], dimensions
        )
        entries = slice(*np.searchsorted(columns, [start, start + NGRAMS_PER_BLOCK]))
        weight_matrix = np.zeros((len(vectors), len(block)), np.float32)
        np.add.at(
            weight_matrix.ravel(),
            rows[entries] * len(block) + columns[entries] - start,
            weights[entries],
        )
        active_rows = np.flatnonzero(np.bincount(rows[entries]))
        vectors[active_rows] += weight_matrix[active_rows] @ block
    return vectors


def encode_ngrams(ngrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Bind each n-gram's letter vectors. On packed sign bits, multiplication is XOR and rotation is by 64-bit word."""
    packed_bits = np.zeros((len(ngrams), dimensions // 64), np.uint64)
    for pos in range(NGRAM):
        letters = ngrams >> (pos * CODE_POINT_BITS) & (1 << CODE_POINT_BITS) - 1
        packed_bits ^= np.roll(encode_letters(letters, dimensions), pos, axis=1)
    return 1 - 2 * np.unpackbits(packed_bits.view(np.uint8), axis=1).astype(np.float32)


def encode_letters(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return each letter's pseudorandom vector as sign bits packed into 64-bit words."""
    return arrays.mix64(
        code_points[:, None].astype(np.int64) << 32 | np.arange(dimensions // 64)
    )


def _extract_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase character n-grams and their text indices, collapsing each run of non-letters to one space."""
    code_points, bounds = arrays.to_code_points([f" {text} " for text in texts])
    letters = _letter_table().take(code_points)
    mask = letters != SPACE
    mask[1:] |= mask[:-1].copy()
    mask[bounds[:-1]] = True
    letters = letters[mask].astype(np.int64)
    bounds = arrays.sizes_to_bounds(np.add.reduceat(mask, bounds[:-1]))
    text_ids = arrays.bounds_to_parent_indices(bounds)
    count = max(len(letters) - NGRAM + 1, 0)
    ngrams = letters[:count].copy()
    for pos in range(1, NGRAM):
        ngrams <<= CODE_POINT_BITS
        ngrams |= letters[pos : pos + count]
    within_text = text_ids[:count] == text_ids[NGRAM - 1 :]
    return ngrams[within_text], text_ids[:count][within_text]


@cache
def _letter_table() -> np.ndarray:
    return np.where(arrays.in_categories("L"), arrays.lower_case(), SPACE).astype(
        np.uint32
    )
