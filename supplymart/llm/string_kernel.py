"""The gap-weighted subsequence kernel of Lodhi et al., "Text Classification using String Kernels" (2002).

Two strings are similar if they share subsequences of three symbols, which need not be contiguous.
Each skipped symbol multiplies an occurrence's weight by ``DECAY``, so a string with an inserted, doubled or replaced
letter stays close to the original. Every code point is a distinct symbol.
"""

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np

from supplymart.llm import arrays

DECAY = 0.5
OCCURRENCES_PER_BLOCK = 200_000
# Boundary markers are control characters, so they never occur in an alphabetic word.
_WORD_START, _WORD_END = 2, 3


class Landmarks:
    """Reference strings against which the kernel is evaluated.

    Without a ``window``, strings are whole words: start and end markers count as symbols, and self-similarity is
    normalised to 1. With a ``window``, they are substrings of that length from anywhere in a text. These have no
    boundary markers and share one norm, that of a window whose letters are all distinct.
    """

    def __init__(self, strings: list[str], window: int | None = None) -> None:
        self.strings, self.window = strings, window
        # Only symbols in the landmarks can match. All others map to id 0, which no landmark subsequence contains.
        alphabet = np.union1d(
            arrays.to_code_points(strings)[0], [_WORD_START, _WORD_END]
        )
        self._numbers = np.zeros(alphabet[-1] + 2, np.int32)
        self._numbers[alphabet] = np.arange(1, len(alphabet) + 1)
        self._n_symbols = len(alphabet) + 1
        # Likewise, only two-symbol prefixes in the landmarks get a row of features, one for each third symbol.
        has_prefix = np.zeros(self._n_symbols**2, bool)
        for _, code_points in self._blocks(strings):
            has_prefix[self._openings(self._numbers[code_points])] = True
        self._first_cells = (
            np.cumsum(has_prefix) * has_prefix * self._n_symbols
        ).astype(np.int32)
        self._n_cells = (has_prefix.sum() + 1) * self._n_symbols

    def gram_matrix(self, strings: list[str]) -> np.ndarray:
        """Compute the kernel between every string (rows) and every landmark (columns)."""
        feature_ids, landmark_ids, weights = self._sparse_features()
        unique_ids, rows = np.unique(feature_ids, return_inverse=True)
        features = np.zeros((len(unique_ids) + 1, len(self.strings)), np.float32)
        np.add.at(features, (rows, landmark_ids), weights)
        feature_to_row = np.full(self._n_cells, len(unique_ids), np.int32)
        feature_to_row[unique_ids] = np.arange(len(unique_ids))
        gram = np.zeros((len(strings), len(self.strings)), np.float32)
        for indices, code_points in self._blocks(strings):
            matches = zip(
                _triples(len(code_points))[2], feature_to_row[self._cells(code_points)]
            )
            gram[indices] = (
                sum(decay * features[rows] for decay, rows in matches)
                / self._norms(code_points)[:, None]
            )
        return gram

    def collapse(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark kernel coefficients into one weight per subsequence feature."""
        feature_ids, landmark_ids, weights = self._sparse_features()
        feature_weights = np.zeros(self._n_cells, np.float32)
        np.add.at(feature_weights, feature_ids, weights * coefficients[landmark_ids])
        return feature_weights

    def evaluate(self, strings: list[str], feature_weights: np.ndarray) -> np.ndarray:
        """Compute ``gram_matrix(strings) @ coefficients`` at a cost independent of the number of landmarks."""
        values = np.zeros(len(strings), np.float32)
        for indices, code_points in self._blocks(strings):
            values[indices] = self._values(code_points, feature_weights)
        return values

    def slide(self, code_points: np.ndarray, feature_weights: np.ndarray) -> np.ndarray:
        """Compute ``evaluate`` for every full sliding window over a sequence of code points."""
        values = np.zeros(max(len(code_points) - self.window + 1, 0), np.float32)
        norm = np.linalg.norm(_triples(self.window)[2])
        for start in range(0, len(values), OCCURRENCES_PER_BLOCK):
            block = values[start : start + OCCURRENCES_PER_BLOCK]
            symbols = self._numbers.take(
                code_points[start : start + len(block) + self.window - 1], mode="clip"
            )
            scaled, prefixes = symbols * self._n_symbols, []
            # Adjacent windows share most occurrences, so look them up once per span and reuse them across windows.
            for span in range(2, self.window):
                prefixes.append(
                    self._first_cells.take(scaled[: 1 - span] + symbols[span - 1 :])
                )
                suffixes = symbols[span:]
                span_scores = sum(
                    feature_weights.take(prefix[: len(suffixes)] + suffixes)
                    for prefix in prefixes
                )
                span_scores *= DECAY ** (span - 2) / norm
                for offset in range(self.window - span):
                    block += span_scores[offset : offset + len(block)]
        return values

    def _values(self, code_points: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return (
            _triples(len(code_points))[2]
            @ weights.take(self._cells(code_points))
            / self._norms(code_points)
        )

    def _sparse_features(self) -> tuple[np.ndarray, ...]:
        """Return the feature id, landmark id and normalised weight of each subsequence occurrence in the landmarks."""
        entries = []
        for indices, code_points in self._blocks(self.strings):
            weights = np.outer(
                _triples(len(code_points))[2], 1 / self._norms(code_points)
            )
            entries.append(
                (
                    self._cells(code_points).ravel(),
                    np.tile(indices, len(weights)),
                    weights.ravel(),
                )
            )
        return tuple(map(np.concatenate, zip(*entries)))

    def _blocks(self, strings: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of equal-length strings as indices and a code point matrix with one column per string."""
        code_points, bounds = arrays.to_code_points(strings)
        lengths = np.diff(bounds)
        for length in np.unique(lengths[lengths > 0]).tolist():
            bucket = np.flatnonzero(lengths == length)
            block_size = max(1, OCCURRENCES_PER_BLOCK // len(_triples(length + 2)[2]))
            for indices in np.split(bucket, range(block_size, len(bucket), block_size)):
                padded = np.empty((length + 2, len(indices)), np.int32)
                padded[0], padded[-1] = _WORD_START, _WORD_END
                padded[1:-1] = code_points[bounds[indices] + np.arange(length)[:, None]]
                yield indices, padded[1:-1] if self.window else padded

    def _openings(self, symbols: np.ndarray) -> np.ndarray:
        first, second = np.triu_indices(len(symbols) - 1, 1)
        return (symbols * self._n_symbols)[first] + symbols[second]

    def _cells(self, code_points: np.ndarray) -> np.ndarray:
        symbols, (prefix_ids, third, _) = self._numbers.take(
            code_points, mode="clip"
        ), _triples(len(code_points))
        return (
            self._first_cells.take(self._openings(symbols))[prefix_ids] + symbols[third]
        )

    def _norms(self, code_points: np.ndarray) -> np.ndarray:
        """Return ``sqrt(K(x, x))`` for each word, summing over the middle symbols of matching subsequences."""
        if self.window:
            return np.full(
                code_points.shape[1], np.linalg.norm(_triples(self.window)[2])
            )
        by_word = np.ascontiguousarray(code_points.T)
        matches = (by_word[:, :, None] == by_word[:, None, :]).astype(np.float32)
        gaps = np.arange(len(code_points)) - np.arange(len(code_points))[:, None] - 1
        decay = np.where(gaps >= 0, DECAY ** np.abs(gaps), 0).astype(np.float32)
        return np.sqrt(
            np.einsum(
                "wij,wij,wij->w",
                decay.T @ matches @ decay,
                matches,
                decay @ matches @ decay.T,
            )
        )


@cache
def _triples(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the prefix pair id, third position and decay weight for every combination of three positions."""
    pair_to_id = {
        pair: pair_id for pair_id, pair in enumerate(combinations(range(length - 1), 2))
    }
    triples = [
        (pair_to_id[i, j], k, k - i - 2) for i, j, k in combinations(range(length), 3)
    ]
    prefix_ids, third, gaps = np.array(triples).T
    return prefix_ids, third, (DECAY**gaps).astype(np.float32)
