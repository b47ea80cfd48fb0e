"""64-bit word shingle hashes, and lossless filters that prune documents and pairs that cannot be near-duplicates."""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from supplymart.llm import arrays, tasks
from supplymart.operators.shuffles import skew_safe_join

MIN_BUCKETS = 256
SHINGLES_PER_BUCKET = 1_000_000
# Sentinel key that counts as shared in any bucket.
SHARED_KEY = 0
PARITY_WORDS = 16


class Sketch(NamedTuple):
    """A function that derives columns from the hashes and bounds of ``compute_shingle_sets``, and its output schema."""

    compute: Callable[[np.ndarray, np.ndarray], dict]
    schema: str


# Number of shingles per set that ``count_shared_shingles`` samples.
SAMPLED_COUNT_SKETCH = Sketch(
    lambda hashes, bounds: {"n_screened": arrays.totals(_is_sampled(hashes), bounds)},
    "n_screened long",
)


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so that pairs exactly at the threshold match."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def with_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Add each text's set of ``shingles`` and its ``parity`` bitmap."""

    def compute(texts: pa.Array) -> dict:
        hashes, bounds = compute_shingle_sets(texts, width)
        return {
            "shingles": pa.ListArray.from_arrays(bounds, hashes.view(np.int64)),
            "parity": arrays.matrix_to_list_array(
                compute_parity_bitmaps(hashes, bounds)
            ),
        }

    return tasks.annotate(docs, compute, "shingles array<bigint>, parity array<bigint>")


def with_set_summary(
    docs: DataFrame, width: int, sketch: Sketch = SAMPLED_COUNT_SKETCH
) -> DataFrame:
    """Add ``n_shingles``, a 128-bit ``digest`` of the set, and the columns of ``sketch``."""

    def compute(texts: pa.Array) -> dict:
        hashes, bounds = compute_shingle_sets(texts, width)
        digests = [
            xxhash.xxh3_128_digest(part.tobytes())
            for part in np.split(hashes, bounds[1:-1])
        ]
        return {
            "n_shingles": np.diff(bounds),
            "digest": digests,
            **sketch.compute(hashes, bounds),
        }

    return tasks.annotate(
        docs, compute, f"n_shingles bigint, digest binary, {sketch.schema}"
    )


def compute_parity_bitmaps(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a bitmap of ``PARITY_WORDS`` 64-bit words per set, in which each shingle toggles one bit."""
    n_bits = 64 * PARITY_WORDS
    flip_counts = arrays.histograms(
        arrays.bounds_to_parent_indices(bounds),
        (hashes % n_bits).astype(np.int64),
        len(bounds) - 1,
        n_bits,
    )
    return np.packbits(flip_counts % 2 == 1, axis=1).view(np.uint64)


def passes_bitmap_filter(threshold: Fraction) -> Column:
    """Return a predicate that is false when ``size_a``, ``size_b``, ``parity_a`` and ``parity_b`` rule out a match.

    The Hamming distance between the bitmaps and the difference in set sizes are both lower bounds on the size of the
    symmetric difference (Sandes et al., "Bitmap Filter", 2020), so there are no false negatives.
    """
    hamming_sql = " + ".join(
        f"bit_count(parity_a[{word}] ^ parity_b[{word}])"
        for word in range(PARITY_WORDS)
    )
    min_difference = expr(f"greatest({hamming_sql}, abs(size_a - size_b))")
    total_size = expr("size_a + size_b")
    return min_difference * (
        threshold.denominator + threshold.numerator
    ) <= total_size * (threshold.denominator - threshold.numerator)


def filter_candidate_pairs(
    pairs: DataFrame, sketches: DataFrame, threshold: Fraction
) -> DataFrame:
    """Filter ``pairs`` (``a``, ``b``) with ``passes_bitmap_filter``, using ``size`` and ``parity`` in ``sketches``."""
    joined = pairs
    for side in "ab":
        side_sketches = sketches.selectExpr(
            f"set_id AS {side}", f"size AS size_{side}", f"parity AS parity_{side}"
        )
        joined = skew_safe_join(joined, side_sketches, side)
    return joined.filter(passes_bitmap_filter(threshold)).select(*pairs.columns)


def count_shared_shingles(docs: DataFrame, width: int, total_sampled: int) -> DataFrame:
    """Return ``n_shared`` per ``doc_id``: an upper bound on its sampled shingles that also occur in another row.

    At least ``n_screened - n_shared`` shingles are therefore unique to the document. Only shingles with an even hash
    are sampled, across all documents, and they are compared by 32-bit keys within a bucket. Both optimisations can
    only underestimate the unique count, which sends the document on to the exact join, so no match is missed.

    Keys are shuffled as one array per bucket and batch. A shingle's key is emitted at most twice per batch, which is
    enough to mark it as shared. Its remaining occurrences are spread across all buckets, so a line present in every
    document does not cause skew.
    """
    tasks.prepare_session(docs.sparkSession)
    n_buckets = max(MIN_BUCKETS, math.ceil(total_sampled / SHINGLES_PER_BUCKET))

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for samples in tasks.map_slices_in_groups(
            batches, lambda texts, ids: _sample_shingles(texts, ids, width)
        ):
            yield _partition_hashes(*map(np.concatenate, zip(*samples)), n_buckets)

    def count_shared_in_bucket(bucket: pa.Table) -> pa.Table:
        keys, doc_ids = (
            pc.list_flatten(bucket[name]).to_numpy() for name in ("keys", "holders")
        )
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        ids, n_shared = np.unique(
            doc_ids[(counts[inverse] > 1) | (keys == SHARED_KEY)], return_counts=True
        )
        return pa.table({"doc_id": ids, "n_shared": n_shared})

    # Sort so that a retried task builds the same batches and emits the same rows.
    sorted_docs = docs.select(tasks.text_or_empty(), "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    bucketed = sorted_docs.mapInArrow(
        partition_shingles, "bucket bigint, keys array<int>, holders array<bigint>"
    )
    partial_counts = bucketed.groupBy("bucket").applyInArrow(
        count_shared_in_bucket, "doc_id bigint, n_shared bigint"
    )
    return partial_counts.groupBy("doc_id").agg(F.sum("n_shared").alias("n_shared"))


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and their bounds.

    ASCII letters are lowercased. A text with fewer than ``width`` words has one shingle, or none if it has no words.
    """
    words = arrays.split_words(pc.ascii_lower(texts))
    sizes = np.diff(words.bounds)
    padding = np.where(sizes > 0, np.maximum(width - sizes, 0), 0)
    padded = np.insert(
        arrays.hash_parts(words), np.repeat(words.bounds[1:], padding), 0
    )
    bounds = arrays.sizes_to_bounds(sizes + padding)
    hashes, starts = arrays.hash_windows(padded, bounds, width)
    hashes = arrays.mix64(hashes)
    bounds = np.searchsorted(starts, bounds)
    for part in np.split(hashes, bounds[1:-1]):
        part.sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[bounds[:-1][sizes > 0]] = True
    return hashes[is_first], arrays.sizes_to_bounds(arrays.totals(is_first, bounds))


def _is_sampled(hashes: np.ndarray) -> np.ndarray:
    return hashes & 1 == 0


def _sample_shingles(
    texts: pa.Array, doc_ids: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes, bounds = compute_shingle_sets(texts, width)
    sample_mask = _is_sampled(hashes)
    return hashes[sample_mask], np.repeat(
        doc_ids.to_numpy(), arrays.totals(sample_mask, bounds)
    )


def _partition_hashes(
    hashes: np.ndarray, doc_ids: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    order = np.argsort(hashes)
    excess_idx = order[2:][hashes[order[2:]] == hashes[order[:-2]]]
    keys = (hashes >> 1).astype(np.int32)
    buckets = ((hashes >> 33) % n_buckets).astype(np.min_scalar_type(n_buckets))
    keys[excess_idx] = SHARED_KEY
    buckets[excess_idx] = arrays.mix64(doc_ids[excess_idx] + doc_ids[-1:]) % n_buckets
    order = np.argsort(buckets, kind="stable")
    bucket_ids, sizes = np.unique(buckets, return_counts=True)
    bounds = arrays.sizes_to_bounds(sizes)
    return pa.record_batch(
        {
            "bucket": bucket_ids.astype(np.int64),
            "keys": pa.ListArray.from_arrays(bounds, keys[order]),
            "holders": pa.ListArray.from_arrays(bounds, doc_ids[order]),
        }
    )
