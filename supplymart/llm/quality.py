"""Document quality filters based on repetition and on histogram distance from per-language reference profiles.

Ordinary prose has a stable distribution of letters, capitals, spaces and punctuation, and uses its language's most
common words at stable rates. Menus, keyword lists, all-caps text and symbol noise do not. Both histograms are compared
with the language's reference profile by Jensen-Shannon distance, from 0 (identical) to 1 (disjoint).

Short texts differ from any reference because of sampling noise. Each check therefore has a minimum length, below
which no distance is reported. Above it, the threshold is widened by the divergence expected from sampling alone.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, when

from supplymart.llm import arrays, tasks

SYMBOLS = "#*$%&|<>"
WORD_TRIM_CHARS = ".,;:!?\"'()[]«»“”„¿¡"
# Digits are "plain", like lowercase letters: prose may contain long numbers, and numeric tables fail the word check.
CHARACTER_CLASSES = (
    "other",
    "plain",
    "capital",
    "punctuation",
    "space",
    "line",
    "stop",
    "bang",
    "symbol",
)
REPEAT_WINDOW = 8
N_COMMON_WORDS = 16
MAX_LANGUAGES = 500
# Proportions are aggregated as integers so that the result does not depend on summation order.
PROPORTION_BINS = 500
WORD_FREQUENCY_SCALE = 10_000_000


@dataclass(frozen=True)
class QualityThresholds:
    min_words: int = 20
    max_repeated_percent: int = 30
    max_char_distance: float = 0.16
    max_word_distance: float = 0.25
    min_chars_for_distance: int = 80
    min_words_for_distance: int = 30
    # Tolerance, as a multiple of the divergence expected from sampling noise.
    noise_allowance: float = 1.5


@dataclass(frozen=True)
class ReferenceProfile:
    """A language's distributions over ``CHARACTER_CLASSES`` and over ``common_words`` plus a final catch-all bin."""

    char_shares: np.ndarray
    common_words: list[str]
    word_shares: np.ndarray


def fit_reference_profiles(
    docs: DataFrame,
    common_words: int = N_COMMON_WORDS,
    max_languages: int = MAX_LANGUAGES,
) -> dict[str, ReferenceProfile]:
    """Fit a reference profile per ``lang`` from the full text of all documents with a language and at least one word.

    The corpus contains the low-quality documents to be detected, so the statistics are robust to outliers. Character
    classes use the median proportion across documents. Words use the mean proportion, with rows weighted equally
    regardless of length and ties broken alphabetically. Raises ``ValueError`` if there are more than
    ``max_languages`` languages.
    """
    tasks.prepare_session(docs.sparkSession)
    texts = docs.filter("lang IS NOT NULL").select(
        tasks.text_or_empty(), col("lang").cast("string")
    )
    if texts.select("lang").distinct().count() > max_languages:
        raise ValueError(f"The lang column has more than {max_languages} values")
    partial_stats = texts.mapInArrow(
        _aggregate_batches, "lang string, is_word boolean, item string, weight bigint"
    )
    stats = partial_stats.groupBy("lang", "is_word", "item").agg(
        F.sum("weight").alias("weight")
    )
    # Each character histogram bin gets its own window partition, so the rank filter keeps all of them.
    rank_window = Window.partitionBy(
        "lang", when(~col("is_word"), col("item"))
    ).orderBy(desc("weight"), "item")
    top_items = stats.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= common_words
    )
    word_weights = defaultdict(dict)
    char_histograms = defaultdict(
        lambda: np.zeros(len(CHARACTER_CLASSES) * (PROPORTION_BINS + 1))
    )
    for row in sorted(top_items.collect(), key=lambda row: row.rank):
        if row.is_word:
            word_weights[row.lang][row.item] = row.weight / WORD_FREQUENCY_SCALE
        else:
            char_histograms[row.lang][int(row.item)] = row.weight
    return {
        lang: _build_reference_profile(
            counts.reshape(-1, PROPORTION_BINS + 1), word_weights[lang]
        )
        for lang, counts in char_histograms.items()
    }


def assess_quality(
    docs: DataFrame,
    profiles: dict[str, ReferenceProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics for each full text and the pass/fail flag ``kept``, replacing columns of the same names.

    ``n_words``, ``word_chars``  number of tokens split on ASCII whitespace, and their total code points
    ``n_symbols``                number of characters in ``SYMBOLS``
    ``n_dup_lines``              number of non-blank lines that duplicate an earlier line
    ``n_repeat_words``           number of words covered by an 8-gram that occurs more than once in the text
    ``base_failed``              too few words, or too many repeated words
    ``nearest_lang``             language of the nearest profile, with ties broken alphabetically
    ``char_distance``, ``word_distance``  distances from that profile; null below the minimum lengths

    The nearest profile is used, so a missing or wrong ``lang`` does not affect the result. A value exactly at a
    threshold passes. Null and empty texts have zero counts and fail. Without profiles, only the base rules apply.
    No rows are dropped, and duplicate rows get the same result.
    """

    def compute_metrics(texts: pa.Array) -> dict:
        words = arrays.split_words(texts)
        char_counts = _count_character_classes(texts)
        n_words = np.diff(words.bounds)
        n_repeat_words = _count_repeated_words(words)
        base_failed = (n_words < thresholds.min_words) | (
            100 * n_repeat_words > thresholds.max_repeated_percent * n_words
        )
        nearest_lang, char_distance, word_distance = _find_nearest_language(
            words, char_counts, profiles
        )
        char_distance[char_counts.sum(axis=1) < thresholds.min_chars_for_distance] = (
            np.nan
        )
        word_distance[n_words < thresholds.min_words_for_distance] = np.nan
        n_common = max(
            (len(profile.common_words) for profile in profiles.values()), default=0
        )
        char_threshold = _adjust_threshold(
            thresholds.max_char_distance,
            len(CHARACTER_CLASSES) - 1,
            char_counts.sum(axis=1),
            thresholds,
        )
        word_threshold = _adjust_threshold(
            thresholds.max_word_distance, n_common, n_words, thresholds
        )
        return {
            "n_words": n_words,
            "word_chars": arrays.totals(
                pc.utf8_length(words.distinct).to_numpy()[words.codes], words.bounds
            ),
            "n_symbols": char_counts[:, CHARACTER_CLASSES.index("symbol")],
            "n_dup_lines": _count_duplicate_lines(texts),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~(
                base_failed
                | (char_distance > char_threshold)
                | (word_distance > word_threshold)
            ),
            "nearest_lang": nearest_lang,
            "char_distance": np.ma.masked_invalid(char_distance.round(6)),
            "word_distance": np.ma.masked_invalid(word_distance.round(6)),
        }

    return tasks.annotate(
        docs,
        compute_metrics,
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "base_failed boolean, kept boolean, nearest_lang string, char_distance double, word_distance double",
    )


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance between each row of ``counts`` and the ``reference`` distribution."""

    def entropy(values: np.ndarray) -> np.ndarray:
        return -(values * np.log2(np.where(values > 0, values, 1))).sum(axis=-1)

    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(
        np.clip(
            entropy((observed + reference) / 2)
            - (entropy(observed) + entropy(reference)) / 2,
            0,
            1,
        )
    )


def _aggregate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield summed word proportions and histograms of character class proportions, per batch and language."""
    for tables in tasks.map_slices_in_groups(
        batches, lambda texts, langs: pa.concat_tables(_aggregate_slice(texts, langs))
    ):
        grouped = pa.concat_tables(tables).group_by(
            ["lang", "is_word", "item"], use_threads=False
        )
        yield from grouped.aggregate([("weight", "sum")]).rename_columns(
            {"weight_sum": "weight"}
        ).to_batches()


def _aggregate_slice(texts: pa.Array, langs: pa.Array) -> Iterator[pa.Table]:
    for lang in langs.unique():
        lang_texts = texts.filter(pc.equal(langs, lang))
        words = arrays.split_words(lang_texts)
        n_words = np.diff(words.bounds)
        normalised = _normalise_words(words.distinct)
        word_weights = np.bincount(
            words.codes,
            np.repeat(WORD_FREQUENCY_SCALE // np.maximum(n_words, 1), n_words),
            len(normalised),
        )
        is_word = pc.utf8_is_alpha(normalised)
        yield _build_stats_table(
            lang,
            True,
            normalised.filter(is_word),
            word_weights[is_word.to_numpy(zero_copy_only=False)],
        )
        char_counts = _count_character_classes(lang_texts)[n_words > 0]
        bins = np.round(
            PROPORTION_BINS * char_counts / char_counts.sum(axis=1, keepdims=True)
        ).astype(np.int64)
        flat_bins, counts = np.unique(
            bins + np.arange(len(CHARACTER_CLASSES)) * (PROPORTION_BINS + 1),
            return_counts=True,
        )
        yield _build_stats_table(lang, False, pa.array(flat_bins), counts)


def _build_stats_table(
    lang: pa.Scalar, is_word: bool, items: pa.Array, weights: np.ndarray
) -> pa.Table:
    columns = {"item": items.cast(pa.string()), "weight": weights.astype(np.int64)}
    return pa.table(
        {
            "lang": pa.repeat(lang, len(items)),
            "is_word": pa.repeat(is_word, len(items)),
            **columns,
        }
    )


def _build_reference_profile(
    char_histograms: np.ndarray, word_weights: dict[str, float]
) -> ReferenceProfile:
    n_documents = char_histograms[0].sum()
    medians = (2 * char_histograms.cumsum(axis=1) > n_documents).argmax(axis=1)
    common_shares = np.array(list(word_weights.values())) / n_documents
    word_shares = np.append(common_shares, max(1 - common_shares.sum(), 0))
    return ReferenceProfile(
        medians / max(medians.sum(), 1), list(word_weights), word_shares
    )


def _find_nearest_language(
    words: arrays.Parts, char_counts: np.ndarray, profiles: dict[str, ReferenceProfile]
) -> tuple[np.ndarray, ...]:
    """Return each text's nearest language and its character and word distances from that profile."""
    nearest_lang = np.full(len(char_counts), None)
    best_distances = np.full((2, len(char_counts)), np.nan)
    vocabulary = sorted(
        {word for profile in profiles.values() for word in profile.common_words}
    )
    vocab_lookup = pc.index_in(
        _normalise_words(words.distinct), pa.array(vocabulary, words.distinct.type)
    )
    vocab_idx = vocab_lookup.fill_null(-1).to_numpy()[words.codes]
    doc_idx = arrays.bounds_to_parent_indices(words.bounds)[vocab_idx >= 0]
    vocab_idx = vocab_idx[vocab_idx >= 0]
    for lang, profile in sorted(profiles.items()):
        n_common = len(profile.common_words)
        bins = np.full(len(vocabulary), n_common)
        bins[np.searchsorted(vocabulary, profile.common_words)] = np.arange(n_common)
        word_counts = arrays.histograms(
            doc_idx, bins[vocab_idx], len(char_counts), n_common + 1
        )
        word_counts[:, -1] = np.diff(words.bounds) - word_counts[:, :-1].sum(axis=1)
        distances = np.array(
            [
                jensen_shannon(char_counts, profile.char_shares),
                jensen_shannon(word_counts, profile.word_shares),
            ]
        )
        is_closer = ~(distances.sum(axis=0) >= best_distances.sum(axis=0))
        nearest_lang[is_closer], best_distances[:, is_closer] = (
            lang,
            distances[:, is_closer],
        )
    return nearest_lang, *best_distances


def _adjust_threshold(
    max_distance: float,
    degrees_of_freedom: int,
    sample_sizes: np.ndarray,
    thresholds: QualityThresholds,
) -> np.ndarray:
    expected_divergence = degrees_of_freedom / (
        8 * np.log(2) * np.maximum(sample_sizes, 1)
    )
    return np.sqrt(max_distance**2 + thresholds.noise_allowance * expected_divergence)


def _count_repeated_words(words: arrays.Parts) -> np.ndarray:
    doc_word_hashes = arrays.mix64(
        arrays.bounds_to_parent_indices(words.bounds) << 32 | words.codes
    )
    window_hashes, starts = arrays.hash_windows(
        doc_word_hashes, words.bounds, REPEAT_WINDOW
    )
    sorted_hashes = np.sort(window_hashes)
    repeated_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    repeated_starts = starts[
        pc.is_in(pa.array(window_hashes), repeated_hashes).to_numpy(
            zero_copy_only=False
        )
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return arrays.totals(is_repeated, words.bounds)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = arrays.Parts.of(pc.split_pattern(texts, "\n"))
    lines = lines.without(
        pc.equal(pc.ascii_trim(lines.distinct, arrays.WHITE_SPACE), "")
    )
    distinct_lines = np.unique(
        arrays.bounds_to_parent_indices(lines.bounds) << 32 | lines.codes
    )
    return np.diff(lines.bounds) - np.bincount(
        distinct_lines >> 32, minlength=len(texts)
    )


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    code_points, bounds = arrays.to_code_points(arrays.strings(texts))
    classes = _class_table().take(code_points)
    counts = [
        np.bincount(part, minlength=len(CHARACTER_CLASSES))
        for part in np.split(classes, bounds[1:-1])
    ]
    return np.array(counts)


def _normalise_words(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), WORD_TRIM_CHARS)


@cache
def _class_table() -> np.ndarray:
    table = np.zeros(len(arrays.in_categories("L")), np.uint8)
    categories_by_class = {
        "plain": ("L", "M", "N"),
        "capital": ("Lu",),
        "punctuation": ("P",),
        "space": ("Z",),
    }
    for name, categories in categories_by_class.items():
        table[arrays.in_categories(*categories)] = CHARACTER_CLASSES.index(name)
    for name, characters in {
        "space": "\t\v\f\r",
        "line": "\n",
        "stop": ".,",
        "bang": "!?",
        "symbol": SYMBOLS,
    }.items():
        table[[ord(character) for character in characters]] = CHARACTER_CLASSES.index(
            name
        )
    return table
