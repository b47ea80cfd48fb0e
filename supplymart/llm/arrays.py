"""Batches of texts represented as flat arrays of code points, words and hashes.

The items of all texts are stored in one array. ``bounds`` holds the offsets, with one more entry than there are
texts: the items of text ``i`` are at ``bounds[i]:bounds[i + 1]``.
"""

import sys
import unicodedata
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = " \t\n\v\f\r"
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Parts:
    """Dictionary-encoded words or lines of a batch of texts. ``codes`` are indices into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray) -> "Parts":
        encoded = lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            sizes_to_bounds(lists.value_lengths().to_numpy()),
        )

    def without(self, drop_mask: pa.BooleanArray) -> "Parts":
        """Drop the parts whose entry in ``distinct`` is true in ``drop_mask``."""
        indices = np.flatnonzero(drop_mask.to_numpy(zero_copy_only=False)[self.codes])
        return Parts(
            self.distinct,
            np.delete(self.codes, indices),
            self.bounds - np.searchsorted(indices, self.bounds),
        )


def split_words(texts: pa.Array) -> Parts:
    """Split texts into non-empty words on ``WHITE_SPACE`` characters."""
    words = Parts.of(pc.ascii_split_whitespace(texts))
    return words.without(pc.equal(words.distinct, ""))


def strings(array: pa.Array) -> list[str]:
    return array.to_numpy(zero_copy_only=False).tolist()


def matrix_to_list_array(hashes: np.ndarray) -> pa.ListArray:
    """Convert each row of a 64-bit hash matrix to a list of signed integers, since Spark has no unsigned types."""
    return pa.ListArray.from_arrays(
        np.arange(len(hashes) + 1) * hashes.shape[1], hashes.ravel().view(np.int64)
    )


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and the bounds of each text."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return code_points, sizes_to_bounds(
        np.fromiter(map(len, texts), np.int64, len(texts))
    )


@cache
def in_categories(*prefixes: str) -> np.ndarray:
    """Return a mask over all code points that is true where the Unicode category starts with one of ``prefixes``."""
    categories, codes = _unicode_category_table()
    return np.array([category.startswith(prefixes) for category in categories])[codes]


@cache
def lower_case() -> np.ndarray:
    """Return a lookup table that maps each code point to its lowercase code point."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    uppercase = np.flatnonzero(in_categories("Lu", "Lt"))
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return table


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the text that each item belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` for each text."""
    return np.diff(sizes_to_bounds(values)[bounds])


def histograms(
    groups: np.ndarray, classes: np.ndarray, n_groups: int, n_classes: int
) -> np.ndarray:
    """Count items by group (rows) and class (columns)."""
    return np.bincount(
        groups * n_classes + classes, minlength=n_groups * n_classes
    ).reshape(n_groups, n_classes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to distribute 64-bit values uniformly."""
    values = values.astype(np.uint64) + HASH_MULTIPLIER
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_parts(parts: Parts) -> np.ndarray:
    """Compute a 64-bit hash of each word or line that is deterministic across tasks."""
    distinct = parts.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[parts.codes]


def hash_windows(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of each sliding window of ``width`` items within a single text."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for shift in range(1, width):
        window_hashes *= HASH_MULTIPLIER
        window_hashes += hashes[shift : shift + n_windows]
    text_ends = np.repeat(bounds[1:], np.diff(bounds))[:n_windows]
    starts = np.flatnonzero(np.arange(width, n_windows + width) <= text_ends)
    return window_hashes[starts], starts


class WordCache:
    """Memoizes an expensive per-word function in Arrow arrays, capped at roughly ``max_bytes``.

    When the cache is full, the newer half is evicted. Common words tend to appear early, so they stay cached.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], Iterable],
        kind: pa.DataType,
        max_bytes: int = 24 << 20,
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = pa.array([], kind)

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._words, self._values = (
                column[: len(column) // 2] for column in (self._words, self._values)
            )
        words = distinct_words.cast(pa.string())
        # Build the hash table from the requested words and probe it with the cached ones to keep the table small.
        request_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            request_indices.is_valid()
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._values = pa.concat_arrays(
            [self._values, pa.array(self._compute(strings(misses)), self._values.type)]
        )
        self._words = pa.concat_arrays([self._words, misses])
        return self._values.take(cache_indices)


@cache
def _unicode_category_table() -> tuple[list[str], np.ndarray]:
    category_codes: dict[str, int] = {}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    codes = np.fromiter(
        (
            category_codes.setdefault(category, len(category_codes))
            for category in categories
        ),
        np.uint8,
    )
    return list(category_codes), codes
