"""Detect license notices, including reworded or partial ones, and report their spans and coverage.

Texts and templates are tokenized into lowercase alphanumeric runs, so wrapping, punctuation and comment markers
are ignored. Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum hash in each window of word
n-grams, which guarantees a shared fingerprint for any three consecutive matching words. An inverted index maps a
text's fingerprints to candidate templates and positions. Hits that occur in the same order in both the text and
the template are chained, and each chain is aligned word by word in a band that spans all its diagonals (Chao,
Pearson and Miller, 1992). A clause inserted into a license therefore widens the band instead of preventing a match.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from supplymart.llm import arrays, tasks
from supplymart.llm.license_templates import DEFAULT_TEMPLATES, Template

NGRAM_WORDS = 2
WINDOW_NGRAMS = 2
BAND_WORDS = 8
MIN_COVERAGE = 0.7
# Cap the size of the index because it is sent to every task.
MAX_TEMPLATE_CHARS = 10_000_000
# Alignment scores for a matched, substituted or deleted template word, and for a word inserted in the text.
MATCH, MISMATCH, GAP, INSERTION = 2, -1, -1, -0.5
# Words that negate a notice when they precede the license name.
NEGATION_WORDS = "not never nor longer"


def scan(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
    band: int = BAND_WORDS,
) -> DataFrame:
    """Add or replace ``licenses``, an array of the notices found in each full text, ordered by position.

    Each notice has ``license``, ``start`` and ``end`` (code points, end exclusive), and ``coverage``, the fraction
    of template words matched, which is at least ``min_coverage``. Overlaps are resolved by alignment score, then
    coverage, then license name. Negated notices such as "not licensed under" are excluded. Null or empty texts
    have no notices. All rows are preserved, and only the text column is read.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates exceed {MAX_TEMPLATE_CHARS} characters; scan for them in several passes"
        )
    index = TemplateIndex(templates, min_coverage, band)
    return tasks.annotate(
        docs,
        lambda texts: {"licenses": index.find(arrays.strings(texts))},
        "licenses array<struct<license: string, start: bigint, end: bigint, coverage: double>>",
    )


class TemplateIndex:
    """Tokenized templates with an inverted index from winnowed fingerprints to (template, position) postings."""

    def __init__(
        self, templates: Sequence[Template], min_coverage: float, band: int
    ) -> None:
        self._min_coverage = min_coverage
        self._band = band
        self._patterns = [_Pattern.of(template) for template in templates]
        self._postings = defaultdict(list)
        self._denials = set(_Words.of([NEGATION_WORDS]).hashes.tolist())
        for template_id, pattern in enumerate(self._patterns):
            for fingerprint, pos in pattern.fingerprints:
                self._postings[fingerprint].append((template_id, pos))

    def find(self, texts: list[str]) -> list[list[dict]]:
        words = _Words.of(texts)
        fingerprints, positions = winnow(words.hashes, words.bounds)
        is_hit = pc.is_in(
            pa.array(fingerprints), pa.array(list(self._postings), pa.uint64())
        )
        hits = np.flatnonzero(is_hit.to_numpy(zero_copy_only=False))
        text_ids = np.searchsorted(words.bounds, positions[hits], "right") - 1
        notices: list[list[dict]] = [[] for _ in texts]
        unique_text_ids, group_starts = np.unique(text_ids, return_index=True)
        for i, text_hits in zip(
            unique_text_ids.tolist(), np.split(hits, group_starts[1:])
        ):
            candidates, word_set = defaultdict(list), set(
                words.hashes[words.bounds[i] : words.bounds[i + 1]].tolist()
            )
            for fingerprint, pos in zip(
                fingerprints[text_hits].tolist(), positions[text_hits].tolist()
            ):
                for template_id, template_pos in self._postings[fingerprint]:
                    candidates[template_id].append((pos, template_pos))
            matches = [
                match
                for template_id, template_hits in candidates.items()
                if self._may_match(self._patterns[template_id], word_set)
                for match in self._matches(
                    self._patterns[template_id], template_hits, words, i
                )
            ]
            notices[i] = _resolve_overlaps(matches, words)
        return notices

    def _may_match(self, pattern: "_Pattern", word_set: set[int]) -> bool:
        min_matches = self._min_coverage * len(pattern.words)
        return (
            pattern.key_words <= word_set
            and sum(word in word_set for word in pattern.words) >= min_matches
        )

    def _matches(
        self,
        pattern: "_Pattern",
        hits: list[tuple[int, int]],
        words: "_Words",
        row: int,
    ) -> Iterator[tuple]:
        """Align a template along each chain and yield (score, coverage, license, first word, last word, is_negated)."""
        # Keep the padding narrower than the template so that consecutive notices are aligned separately.
        length = len(pattern.words)
        padding = min(self._band, (len(pattern.words) - 1) // 2)
        for min_diag, max_diag in chain_diagonals(hits, length):
            start = max(min_diag - padding, int(words.bounds[row]))
            window = words.hashes[
                start : min(max_diag + length + padding, words.bounds[row + 1])
            ].tolist()
            if not self._may_match(pattern, set(window)):
                continue
            mid_diag = (min_diag + max_diag) // 2
            score, matched = align(
                pattern.words, window, mid_diag - start, max_diag - mid_diag + padding
            )
            if (
                matched
                and len(matched) >= self._min_coverage * length
                and pattern.has_key_phrases(matched)
            ):
                first, last = start + min(matched.values()), start + max(
                    matched.values()
                )
                is_negated = any(
                    self._is_denied(words, first, start + matched[p[0]])
                    for p in pattern.key_phrases[:1]
                )
                n_unmatched = length - len(matched)
                yield score + GAP * n_unmatched, len(
                    matched
                ) / length, pattern.license, first, last, is_negated

    def _is_denied(self, words: "_Words", notice_start: int, name_pos: int) -> bool:
        """Check for a negation just before or within a notice, with no punctuation between it and the license name."""
        for pos in reversed(range(max(notice_start - 2, 0), name_pos)):
            if words.starts[pos + 1] - words.ends[pos] != 1:
                break
            if int(words.hashes[pos]) in self._denials:
                return True
        return False


def chain_diagonals(
    hits: list[tuple[int, int]], template_length: int
) -> set[tuple[int, int]]:
    """Chain (text position, template position) hits and return each chain's minimum and maximum diagonal.

    Hits must be sorted by text position. Each extends the earlier chain that scores highest after a penalty for
    the diagonal shift, or starts a new one. Hits are assigned to the highest-scoring chain first.
    """
    hit_score = MATCH * (NGRAM_WORDS + WINDOW_NGRAMS - 1)
    max_distance = template_length * (1 + MATCH / -INSERTION)
    diagonals = [pos - template_pos for pos, template_pos in hits]
    links = []
    for i, (pos, template_pos) in enumerate(hits):
        candidates = [
            (links[j][0] + hit_score + INSERTION * abs(diagonals[i] - diagonals[j]), j)
            for j in range(bisect_left(hits, (pos - max_distance,)), i)
            if hits[j][0] < pos and hits[j][1] < template_pos
        ]
        links.append(max([(hit_score, i), *candidates]))
    spans, visited = set(), set()
    for i in sorted(range(len(hits)), key=lambda i: -links[i][0]):
        chain = []
        while i not in visited:
            visited.add(i)
            chain.append(diagonals[i])
            i = links[i][1]
        if chain:
            spans.add((min(chain), max(chain)))
    return spans


def winnow(
    word_hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes that are the minimum of at least one window, and their starting word positions.

    Texts shorter than one window keep all their n-grams.
    """
    ngrams, positions = arrays.hash_windows(word_hashes, bounds, NGRAM_WORDS)
    bounds = np.searchsorted(positions, bounds)
    text_ids = arrays.bounds_to_parent_indices(bounds)
    n_windows = max(len(ngrams) - WINDOW_NGRAMS + 1, 0)
    shifted = [ngrams[shift : shift + n_windows] for shift in range(WINDOW_NGRAMS)]
    window_min = np.minimum.reduce(shifted)
    within_text = text_ids[:n_windows] == text_ids[WINDOW_NGRAMS - 1 :]
    selected = (np.diff(bounds) < WINDOW_NGRAMS)[text_ids]
    for shift, hashes in enumerate(shifted):
        selected[shift : shift + n_windows] |= within_text & (hashes == window_min)
    return ngrams[selected], positions[selected]


def align(
    template: Sequence, words: Sequence, diagonal: int, band: int
) -> tuple[float, dict[int, int]]:
    """Run banded Smith-Waterman alignment, pairing template word ``i`` only within ``band`` of ``i + diagonal``.

    Returns the best score and a mapping from each matched template position to its position in ``words``.
    """
    # Each cell holds a score and a linked list of matches for traceback.
    empty = best = (0, None)
    prev_row: dict[int, tuple] = {}
    for i, template_word in enumerate(template):
        row = {}
        for j in range(
            max(i + diagonal - band, 0), min(i + diagonal + band + 1, len(words))
        ):
            score, path = prev_row.get(j - 1, empty)
            cell = (
                (score + MATCH, (i, j, path))
                if words[j] == template_word
                else (score + MISMATCH, path)
            )
            for (score, path), cost in (
                (prev_row.get(j, empty), GAP),
                (row.get(j - 1, empty), INSERTION),
            ):
                if score + cost > cell[0]:
                    cell = (score + cost, path)
            if cell[0] > 0:
                row[j] = cell
                if cell[0] > best[0]:
                    best = cell
        prev_row = row
    matched, path = {}, best[1]
    while path:
        i, matched[i], path = path
    return best[0], matched


@dataclass(frozen=True)
class _Words:
    """Word hashes for a batch of texts, with each word's span relative to its own text."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "_Words":
        code_points, text_bounds = arrays.to_code_points([text + " " for text in texts])
        letters = _letter_hashes().take(code_points)
        starts, ends = arrays.find_runs(letters != 0)
        bounds = np.searchsorted(starts, text_bounds)
        # A double prefix sum weights each letter by its distance from the word's end, making the hash order-sensitive.
        prefix_sum = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters)])
        prefix_sum2 = np.cumsum(prefix_sum)
        hashes = (
            prefix_sum2[ends]
            - prefix_sum2[starts]
            - prefix_sum[starts] * (ends - starts).astype(np.uint64)
        )
        offsets = np.repeat(text_bounds[:-1], np.diff(bounds))
        return cls(
            arrays.mix64(hashes ^ arrays.mix64(letters[starts])),
            bounds,
            starts - offsets,
            ends - offsets,
        )


@dataclass(frozen=True)
class _Pattern:
    license: str
    words: list[int]
    fingerprints: list[tuple[int, int]]
    key_phrases: list[range]
    key_words: frozenset[int]

    @classmethod
    def of(cls, template: Template) -> "_Pattern":
        words = _Words.of([template.text])
        if len(words.hashes) < NGRAM_WORDS + WINDOW_NGRAMS - 1:
            raise ValueError(
                f"A template of {template.license} is too short to be fingerprinted"
            )
        brackets = re.finditer(r"\[.*?\]", template.text)
        phrases = [
            range(*np.searchsorted(words.starts, bracket.span()))
            for bracket in brackets
        ]
        hashes, (fingerprints, positions) = words.hashes.tolist(), winnow(
            words.hashes, words.bounds
        )
        key_words = frozenset(hashes[pos] for phrase in phrases for pos in phrase)
        return cls(
            template.license,
            hashes,
            list(zip(fingerprints.tolist(), positions.tolist())),
            phrases,
            key_words,
        )

    def has_key_phrases(self, matched: dict[int, int]) -> bool:
        return all(
            pos in matched and matched[pos] - matched[phrase[0]] == pos - phrase[0]
            for phrase in self.key_phrases
            for pos in phrase
        )


def _resolve_overlaps(matches: list[tuple], words: _Words) -> list[dict]:
    covered_positions: set[int] = set()
    notices = []
    for _, coverage, license_id, first, last, is_negated in sorted(
        matches, key=lambda m: (-m[0], -m[1], *m[2:])
    ):
        if covered_positions.isdisjoint(range(first, last + 1)):
            covered_positions.update(range(first, last + 1))
            span = {"start": int(words.starts[first]), "end": int(words.ends[last])}
            if not is_negated:
                notices.append({"license": license_id, **span, "coverage": coverage})
    return sorted(notices, key=lambda notice: notice["start"])


@cache
def _letter_hashes() -> np.ndarray:
    return np.where(
        arrays.in_categories("L", "N"), arrays.mix64(arrays.lower_case()), np.uint64(0)
    )
