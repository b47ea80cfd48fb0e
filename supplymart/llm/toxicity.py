"""Toxicity classification using support vector machines with a subsequence string kernel and Nyström landmarks.

A label marks a sentence or document as toxic, but not which part makes it so. Training therefore treats each labelled
text as a bag of instances (Andrews et al., "Support Vector Machines for Multiple-Instance Learning", 2002). Instances
that explain the toxic labels are the positive examples, and all instances from clean texts are the negative ones.

Each text is split in two ways, with one classifier for each. The word classifier distinguishes an insult from a longer
word that merely contains one. The sliding-window classifier crosses word boundaries, so it detects insults that are
split up, joined to adjacent words or made of ordinary words. Logistic regression pools the margins into a probability.

The kernel tolerates inserted, doubled and replaced letters. Preprocessing maps leetspeak to letters and drops
all other non-letter characters.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, xxhash64

from supplymart.llm import arrays, shingles, tasks
from supplymart.llm.kernel_machine import BIAS, NEGATIVES_PER_BATCH, Machine
from supplymart.llm.string_kernel import Landmarks

MAX_TEXTS_PER_LABEL = 2_000
MAX_CHARS_PER_LABEL = 5_000_000
N_LANDMARKS = 600
WINDOW_LETTERS = 6
# Longer runs of letters are scored as several overlapping words.
MAX_WORD_LENGTH = 24
# Characters that substitute for a letter when they appear inside a word.
LEETSPEAK_MAP = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a"}

NGRAM_LENGTHS = (8, 7, 6, 5, 4)
# Minimum ratio of an insult's frequency in toxic texts to its frequency in clean ones. Windows can match by chance
# across word boundaries, so they need a higher threshold.
MIN_LIFT = 6
MIN_WINDOW_LIFT = 100
# A word's evidence rises linearly from 0 at this margin to 1 at this margin plus one.
EVIDENCE_MARGIN = -0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Classifiers for ``words`` and ``windows``, and the logistic regression weights that pool their outputs."""

    words: Machine
    windows: Machine
    pooling: np.ndarray


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = MAX_TEXTS_PER_LABEL,
    max_chars: int = MAX_CHARS_PER_LABEL,
    n_landmarks: int = N_LANDMARKS,
) -> ToxicityModel:
    """Train a model on the sentences or documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Fitting uses a bounded sample, selected by a hash of the id: per label, at most ``max_texts`` whole texts and
    ``max_chars`` characters in total. Null labels and ids are ignored, an id with both labels is toxic, and
    duplicate texts count once. Without examples of both labels, the model predicts every text as non-toxic.
    """
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("int(max(int(toxic) > 0)) AS toxic"))
    )
    doc_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    label_counts = dict(doc_labels.groupBy("toxic").count().collect())
    sample = _sample_training_texts(docs, doc_labels, max_texts, max_chars).toArrow()
    sample = sample.sort_by([("toxic", "ascending"), ("text", "ascending")])
    is_toxic = sample["toxic"].to_numpy() == 1
    prior = (label_counts.get(1, 0) + 0.1) / (sum(label_counts.values()) + 1)
    model = _fit_sample(sample["text"].combine_chunks(), is_toxic, prior, n_landmarks)
    tasks.release_memory()
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and ``n_insults`` (count of positive-margin matches).

    Texts are scored in full, regardless of length. Null and empty texts are scored as having no evidence of toxicity.
    All rows are preserved, identical texts get identical scores, and existing columns with these names are replaced.
    """
    caches: list[arrays.WordCache] = []

    def score_batch(texts: pa.Array) -> dict:
        if not caches:
            caches.append(
                arrays.WordCache(
                    lambda new_words: model.words.margins(new_words).round(4),
                    pa.float32(),
                )
            )
        words = _tokenize_words(texts)
        margins = caches[0](words.distinct).to_numpy()[words.codes]
        n_spans = _count_toxic_spans(words, model.windows)
        scores = _sigmoid(
            _build_features(margins, words.bounds, n_spans) @ model.pooling
        ).round(4)
        n_insults = np.maximum(arrays.totals(margins > 0, words.bounds), n_spans)
        return {
            "score": scores,
            "predicted": 1 * (scores >= 0.5),
            "n_insults": n_insults,
        }

    return tasks.annotate(
        docs, score_batch, "score double, predicted int, n_insults bigint"
    )


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_chars: int
) -> DataFrame:
    sort_keys = [xxhash64("doc_id"), col("doc_id")]
    clean, toxic = (
        labels.filter(col("toxic") == label).orderBy(*sort_keys).limit(max_texts)
        for label in (0, 1)
    )
    sampled = docs.select("doc_id", tasks.text_or_empty()).join(
        broadcast(clean.union(toxic)), "doc_id"
    )
    texts = (
        sampled.filter(F.length("text") <= max_chars)
        .groupBy("toxic", "text")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    window = (
        Window.partitionBy("toxic")
        .orderBy(*sort_keys, "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_limits = (F.sum(F.length("text")).over(window) <= max_chars) & (
        count("*").over(window) <= max_texts
    )
    return (
        texts.withColumn("fits", within_limits).filter("fits").select("toxic", "text")
    )


def _fit_sample(
    texts: pa.Array, is_toxic: np.ndarray, prior: float, n_landmarks: int
) -> ToxicityModel:
    words = _tokenize_words(texts)
    novelty = _novelty_weights(texts)
    tasks.release_memory()
    word_svm, window_svm = (
        fit_svm(words, is_toxic, novelty, n_landmarks)
        for fit_svm in (_fit_word_classifier, _fit_window_classifier)
    )
    if not word_svm.coefficients.any() and not window_svm.coefficients.any():
        return ToxicityModel(
            word_svm,
            window_svm,
            np.array([min(np.log(prior / (1 - prior)), -0.1), 0, 0, 0, 0]),
        )
    margins = word_svm.margins(arrays.strings(words.distinct))[words.codes]
    features = _build_features(
        margins, words.bounds, _count_toxic_spans(words, window_svm)
    )
    sample_weights = len(texts) * np.where(
        is_toxic, prior / is_toxic.sum(), (1 - prior) / (~is_toxic).sum()
    )
    return ToxicityModel(
        word_svm, window_svm, _fit_logistic(features, is_toxic, sample_weights)
    )


def _fit_word_classifier(
    words: arrays.Parts, is_toxic: np.ndarray, novelty: np.ndarray, n_landmarks: int
) -> Machine:
    vocabulary = np.array(arrays.strings(words.distinct), object)
    text_ids, word_ids = np.divmod(
        np.unique(arrays.bounds_to_parent_indices(words.bounds) << 32 | words.codes),
        1 << 32,
    )
    toxic_freq, clean_freq = (
        np.bincount(word_ids, (novelty * mask)[text_ids], len(vocabulary))
        for mask in (is_toxic, ~is_toxic)
    )
    candidates = (
        _select_toxic_words(vocabulary, toxic_freq, clean_freq)
        if toxic_freq.any() and clean_freq.any()
        else word_ids[:0]
    )
    positive_ids = candidates[
        _exceeds_min_lift(
            toxic_freq[candidates],
            clean_freq[candidates],
            toxic_freq.sum(),
            clean_freq.sum(),
        )
    ]
    # A clean text may quote an insult, so one occurrence is not enough to make a candidate a negative example.
    negative_ids = np.setdiff1d(
        np.flatnonzero(clean_freq),
        np.append(positive_ids, candidates[clean_freq[candidates] <= 1]),
    )
    if not len(positive_ids) or not len(negative_ids):
        return Machine(Landmarks(["a"]), np.zeros(1))

    negatives = vocabulary[_rank_by_score(negative_ids, clean_freq)]

    def mine_hard_negatives(svm: Machine) -> np.ndarray:
        margins = svm.margins(negatives.tolist())
        return negatives[_rank_by_score(np.flatnonzero(margins > BIAS), margins)]

    positives = vocabulary[_rank_by_score(positive_ids, toxic_freq)].tolist()
    return Machine.fit_against(
        positives,
        negatives[:NEGATIVES_PER_BATCH].tolist(),
        mine_hard_negatives,
        n_landmarks,
    )


def _fit_window_classifier(
    words: arrays.Parts, is_toxic: np.ndarray, novelty: np.ndarray, n_landmarks: int
) -> Machine:
    code_points, bounds = _concat_code_points(words)
    has_both_labels = novelty[is_toxic].any() and novelty[~is_toxic].any()
    positives = (
        _find_discriminative_windows(
            np.split(code_points, bounds[1:-1]), is_toxic, novelty
        )
        if has_both_labels
        else {}
    )
    if not positives:
        return Machine(Landmarks(["a" * WINDOW_LETTERS], WINDOW_LETTERS), np.zeros(1))

    clean_code_points = code_points[np.repeat(~is_toxic, np.diff(bounds))]
    del code_points
    tasks.release_memory()

    def mine_hard_negatives(svm: Machine) -> Iterator[str]:
        margins = svm.window_margins(clean_code_points)
        seen = set(positives)
        for start in _rank_by_score(np.flatnonzero(margins > BIAS), margins):
            if (window := _window_at(clean_code_points, start)) not in seen:
                seen.add(window)
                yield window

    return Machine.fit_against(
        sorted(positives, key=positives.get)[::-1],
        [],
        mine_hard_negatives,
        n_landmarks,
        WINDOW_LETTERS,
    )


def _find_discriminative_windows(
    texts: list[np.ndarray], is_toxic: np.ndarray, novelty: np.ndarray
) -> dict[str, float]:
    """Map windows that are significantly overrepresented in toxic texts to their weighted toxic document frequency.

    A window that only partly overlaps an insult is far rarer than the adjacent window, and is excluded.
    """

    def hash_text_windows(text_id: int) -> np.ndarray:
        return arrays.hash_windows(
            arrays.mix64(texts[text_id]),
            np.array([0, len(texts[text_id])]),
            WINDOW_LETTERS,
        )[0]

    toxic_ids = np.flatnonzero(is_toxic)
    clean_ids = np.flatnonzero(~is_toxic)
    hash_sets = [np.unique(hash_text_windows(text_id)) for text_id in toxic_ids]
    toxic_hashes = np.concatenate(hash_sets)
    toxic_hashes.sort()
    min_support = (np.log(len(toxic_hashes) + 1) + 1) / -np.log(
        novelty[toxic_ids].sum() / novelty.sum()
    )
    lag = min(max(int(min_support) - 1, 1), len(toxic_hashes))
    frequent_hashes = np.unique(
        toxic_hashes[lag:][
            toxic_hashes[lag:] == toxic_hashes[: len(toxic_hashes) - lag]
        ]
    )
    if not len(frequent_hashes):
        return {}

    def lookup_indices(hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(frequent_hashes, hashes) % len(frequent_hashes)
        return np.where(frequent_hashes[indices] == hashes, indices, -1)

    toxic_freq = np.zeros(len(frequent_hashes) + 1)
    clean_freq = np.zeros(len(frequent_hashes) + 1)
    selected = {}
    for text_id, windows in zip(toxic_ids, hash_sets):
        toxic_freq[lookup_indices(windows)] += novelty[text_id]
    for text_id in clean_ids:
        clean_freq[lookup_indices(hash_text_windows(text_id))] += novelty[text_id]
    toxic_freq[-1] = 0
    has_high_lift = (
        toxic_freq * novelty[clean_ids].sum()
        > MIN_WINDOW_LIFT * clean_freq * novelty[toxic_ids].sum()
    )
    for text_id in toxic_ids:
        windows = np.concatenate(
            [[-1], lookup_indices(hash_text_windows(text_id)), [-1]]
        )
        freq = toxic_freq[windows[1:-1]]
        adjacent_freq = np.maximum(toxic_freq[windows[:-2]], toxic_freq[windows[2:]])
        for start in np.flatnonzero(
            has_high_lift[windows[1:-1]]
            & (freq > min_support)
            & (2 * freq > adjacent_freq)
        ):
            selected[_window_at(texts[text_id], start)] = freq[start]
    return selected


def _count_toxic_spans(words: arrays.Parts, svm: Machine) -> np.ndarray:
    """Count the toxic spans in each text, merging overlapping positive-margin windows into one span."""
    code_points, bounds = _concat_code_points(words)
    starts = np.flatnonzero(svm.window_margins(code_points) > 0)
    text_ids = np.searchsorted(bounds, starts, "right") - 1
    within_text = starts + WINDOW_LETTERS <= bounds[text_ids + 1]
    is_span_start = (
        np.diff(starts[within_text], prepend=-WINDOW_LETTERS) >= WINDOW_LETTERS
    )
    return np.bincount(text_ids[within_text][is_span_start], minlength=len(bounds) - 1)


def _concat_code_points(words: arrays.Parts) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all words joined without separators, and the offsets that delimit each text."""
    words_per_text = pa.ListArray.from_arrays(
        words.bounds, words.distinct.cast(pa.string()).take(words.codes)
    )
    return arrays.to_code_points(arrays.strings(pc.binary_join(words_per_text, "")))


def _window_at(code_points: np.ndarray, start: int) -> str:
    return code_points[start : start + WINDOW_LETTERS].tobytes().decode("utf-32-le")


def _novelty_weights(texts: pa.Array) -> np.ndarray:
    """Weight texts so that near-duplicates count about once in total. Otherwise all their words could look toxic."""
    batches = [
        shingles.compute_shingle_sets(text_slice, 5)
        for (text_slice,) in tasks.iter_slices(texts)
    ]
    hash_sets = [
        hash_set
        for hashes, bounds in batches
        for hash_set in np.split(hashes, bounds[1:-1])
    ]
    all_hashes = np.sort(np.concatenate([np.zeros(0, np.uint64), *hash_sets]))
    doc_freqs = (
        np.searchsorted(all_hashes, hash_set, "right")
        - np.searchsorted(all_hashes, hash_set)
        for hash_set in hash_sets
    )
    return np.array([(1 / counts).sum() / max(len(counts), 1) for counts in doc_freqs])


def _select_toxic_words(
    vocabulary: np.ndarray, toxic_freq: np.ndarray, clean_freq: np.ndarray
) -> np.ndarray:
    """Return the ids of the words that explain the toxic labels.

    Words are grouped by shared character n-grams, so that rare variants of an insult pool their counts. The
    toxic-skewed group with the highest log-likelihood ratio is selected greedily and its words are removed, until
    no group exceeds the best score expected by chance.
    """
    totals = np.array([toxic_freq.sum(), clean_freq.sum()])
    llr_threshold = np.log(len(vocabulary)) + 1
    excess_rate = toxic_freq / totals[0] - MIN_LIFT * clean_freq / totals[1]
    groups = _group_words_by_ngram(
        vocabulary,
        excess_rate,
        toxic_freq * np.log(totals.sum() / totals[0]) / llr_threshold,
    )
    word_ids = np.concatenate([np.zeros(0, np.int64), *groups])
    group_ids = np.repeat(np.arange(len(groups)), [len(group) for group in groups])
    is_remaining = np.ones(len(vocabulary), bool)
    while groups:
        observed = np.array(
            [
                np.bincount(group_ids, (freq * is_remaining)[word_ids])
                for freq in (toxic_freq, clean_freq)
            ]
        )
        expected = np.outer(totals / totals.sum(), observed.sum(axis=0))
        llr = (observed * np.log((observed + 1e-9) / (expected + 1e-9))).sum(
            axis=0
        ) * _exceeds_min_lift(*observed, *totals)
        if llr.max() <= llr_threshold:
            break
        is_remaining[groups[llr.argmax()]] = False
    return np.flatnonzero(~is_remaining)


def _exceeds_min_lift(
    toxic_freq: np.ndarray,
    clean_freq: np.ndarray,
    toxic_total: float,
    clean_total: float,
) -> np.ndarray:
    return toxic_freq * clean_total > MIN_LIFT * clean_freq * toxic_total


def _group_words_by_ngram(
    vocabulary: np.ndarray, excess_rate: np.ndarray, support: np.ndarray
) -> list[np.ndarray]:
    """Return the single-word and shared-n-gram groups that skew toxic and have enough support to be significant."""
    groups = list(np.flatnonzero((excess_rate > 0) & (support > 1))[:, None])
    blocks = np.array_split(
        np.arange(len(vocabulary), dtype=np.int32), 1 + len(vocabulary) // 20_000
    )
    for length in NGRAM_LENGTHS:
        ngrams = pa.concat_tables(
            _extract_ngrams(vocabulary, block, length) for block in blocks
        ).sort_by("fragment")
        hashes, word_ids = (column.to_numpy() for column in ngrams.columns)
        starts = np.flatnonzero(
            np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
        )
        ends = np.append(starts[1:], len(word_ids))
        is_candidate = (np.add.reduceat(excess_rate[word_ids], starts) > 0) & (
            np.add.reduceat(support[word_ids], starts) > 1
        )
        groups += [
            np.unique(word_ids[start:end])
            for start, end in zip(starts[is_candidate], ends[is_candidate])
        ]
    return groups


def _extract_ngrams(vocabulary: np.ndarray, words: np.ndarray, length: int) -> pa.Table:
    code_points, bounds = arrays.to_code_points(
        [f"<{word}>" for word in vocabulary[words]]
    )
    hashes, starts = arrays.hash_windows(arrays.mix64(code_points), bounds, length)
    return pa.table(
        {
            "fragment": hashes,
            "word": words[arrays.bounds_to_parent_indices(bounds)[starts]],
        }
    )


def _build_features(
    margins: np.ndarray, bounds: np.ndarray, n_spans: np.ndarray
) -> np.ndarray:
    """Build per-text features: an intercept, evidence for a first, second and further insults, and insult density."""
    n_words = np.diff(bounds)
    word_evidence = np.bincount(
        arrays.bounds_to_parent_indices(bounds),
        np.clip(margins - EVIDENCE_MARGIN, 0, 1),
        len(n_words),
    )
    # Both classifiers detect an unobfuscated insult, so take the maximum to avoid double counting.
    insults = np.maximum(word_evidence, n_spans)
    density = np.minimum(100 * insults / np.maximum(n_words, 1), 1)
    count_features = [
        np.clip(insults, 0, 1),
        np.clip(insults - 1, 0, 1),
        np.log1p(np.maximum(insults - 2, 0)) * density,
    ]
    return np.column_stack([np.ones(len(n_words)), *count_features, density])


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    coefficients = np.zeros(features.shape[1])
    ridge = np.diag([1e-3] + [0.1] * (features.shape[1] - 1))
    for _ in range(30):
        probs = _sigmoid(features @ coefficients)
        hessian = (features.T * sample_weights * probs * (1 - probs)) @ features + ridge
        coefficients += np.linalg.solve(
            hessian,
            features.T @ (sample_weights * (labels - probs)) - ridge @ coefficients,
        )
    return coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _rank_by_score(indices: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return indices[np.argsort(-scores[indices], kind="stable")]


def _tokenize_words(texts: pa.Array) -> arrays.Parts:
    """Tokenize into lowercase letter-only words, joining spelt-out words and splitting overlong ones into windows."""
    words = arrays.split_words(texts)
    lowered, leet_chars = pc.utf8_trim(pc.utf8_lower(words.distinct), ".,!?"), "".join(
        LEETSPEAK_MAP
    )
    is_leetspeak = pc.match_substring_regex(
        lowered, rf"\pL[{leet_chars}]|[{leet_chars}]\pL"
    )
    decoded = [
        word.translate(str.maketrans(LEETSPEAK_MAP))
        for word in arrays.strings(lowered.filter(is_leetspeak))
    ]
    lowered = pc.replace_with_mask(
        lowered, is_leetspeak, pa.array(decoded, lowered.type)
    )
    cleaned = pc.replace_substring_regex(lowered, r"\PL+", "")
    lengths = pc.utf8_length(cleaned).to_numpy()
    codes = words.codes.copy()
    bounds = words.bounds
    vocabulary = cleaned.to_numpy(zero_copy_only=False)

    is_single_letter = lengths[codes] == 1
    continues_run = is_single_letter[1:] & is_single_letter[:-1]
    continues_run[bounds[(bounds > 0) & (bounds < len(codes))] - 1] = False
    letter_runs = [
        (start, end + 1)
        for start, end in zip(*arrays.find_runs(continues_run))
        if end - start >= 2
    ]
    joined = ["".join(vocabulary[codes[start:end]]) for start, end in letter_runs]
    codes[[start for start, _ in letter_runs]] = len(cleaned) + np.arange(
        len(letter_runs)
    )
    cleaned = pa.concat_arrays([cleaned, pa.array(joined, cleaned.type)])

    lengths = pc.utf8_length(cleaned).to_numpy()
    stride = MAX_WORD_LENGTH // 2
    overlong_ids = np.flatnonzero(lengths > MAX_WORD_LENGTH)
    windows = [
        " ".join(
            word[start : start + MAX_WORD_LENGTH]
            for start in range(0, len(word) - stride, stride)
        )
        for word in arrays.strings(cleaned.take(overlong_ids))
    ]
    cleaned = pc.replace_with_mask(
        cleaned, lengths > MAX_WORD_LENGTH, pa.array(windows, cleaned.type)
    )
    tokens = arrays.split_words(cleaned)
    word_tokens = pa.ListArray.from_arrays(tokens.bounds, tokens.codes).take(codes)
    return arrays.Parts(
        tokens.distinct,
        word_tokens.flatten().to_numpy(),
        word_tokens.offsets.to_numpy()[bounds],
    )
