"""Find all word pairs at edit distance 1 (one code point inserted, deleted or replaced) by dense prefix-suffix tiling.

Two distinct words are one edit apart if and only if the lengths of their common prefix and common suffix sum to at
least the longer length minus one. A tile checks this for a pair of word blocks at once, on padded code point matrices.

Blocking limits each tile to candidate matches. With ``base`` as the shorter length of a pair, the edit falls in one of
a few position windows, and both words are identical outside that window. Words are therefore bucketed by their content
outside each window. A bucket larger than one block has its window split again. Once the window is a single position,
the bucket is hash-partitioned into blocks that are compared pairwise in separate tasks. Each pair is found exactly once.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from supplymart.llm import arrays, tasks
from supplymart.operators.levels import union_all
from supplymart.operators.shuffles import skew_safe_join

# Code points compared per tile of two full blocks, so longer words mean smaller blocks. Does not affect results.
TILE_CELLS = 200_000
MIN_BLOCK_WORDS = 4
WINDOWS_PER_SPLIT = 3
CELLS_PER_BATCH = 2_000_000
# Outside the Unicode range, so it never matches a real code point.
_PADDING = 0x110000
_BUCKET_KEYS = ("base", "low", "high", "outside")


def with_edit_neighbours(
    vocabulary: DataFrame,
    materialise: Callable[[DataFrame], DataFrame],
    tile_cells: int = TILE_CELLS,
) -> DataFrame:
    """Add edit-neighbour statistics to a vocabulary of distinct, non-empty ``word`` values with counts ``n``.

    ``n_near`` is the number of words at edit distance 1. ``commonest`` is the most frequent of them, with ties broken
    by code point order, and ``commonest_n`` is its count; both are null if there are no neighbours. ``materialise``
    stores intermediate tables.
    """
    tasks.prepare_session(vocabulary.sparkSession)
    tiles = _build_tiles(_assign_buckets(vocabulary, materialise, tile_cells))
    partial_stats = tiles.mapInArrow(
        _compare_tiles, "word string, n_near bigint, rarity bigint, commonest string"
    )
    merged = (
        union_all([vocabulary, partial_stats])
        .groupBy("word")
        .agg(
            expr("max(n) AS n"),
            expr("coalesce(sum(n_near), 0) AS n_near"),
            expr("min(IF(n_near > 0, struct(rarity, commonest), NULL)) AS best"),
        )
    )
    return merged.selectExpr(
        "word", "n", "n_near", "best.commonest", "-best.rarity AS commonest_n"
    )


def _assign_buckets(
    vocabulary: DataFrame,
    materialise: Callable[[DataFrame], DataFrame],
    tile_cells: int,
) -> DataFrame:
    """Assign words to buckets, as both the shorter and the longer of a pair, and add each bucket's ``n_blocks``."""
    block_size_sql = (
        f"greatest({MIN_BLOCK_WORDS}, floor(sqrt({tile_cells:d} / (base + 1))))"
    )
    with_base = vocabulary.selectExpr(
        "word", "n", "explode(array(length(word), length(word) - 1)) AS base"
    )
    members = _split_windows(
        with_base.filter("base > 0").selectExpr("*", "0 AS low", "base AS high")
    )
    assignments = []
    while True:
        block_counts = members.groupBy(*_BUCKET_KEYS).agg(
            expr(f"int(ceil(count(*) / {block_size_sql})) AS n_blocks")
        )
        oversized_buckets = materialise(block_counts.filter("n_blocks > 1"))
        with_block_counts = skew_safe_join(
            members, oversized_buckets, _BUCKET_KEYS, "left"
        ).fillna({"n_blocks": 1})
        should_split = expr("n_blocks > 1 AND high - low > 1")
        assignments.append(with_block_counts.filter(~should_split))
        if oversized_buckets.filter(should_split).isEmpty():
            return union_all(assignments)
        members = _split_windows(materialise(with_block_counts.filter(should_split)))


def _split_windows(members: DataFrame) -> DataFrame:
    n_parts_sql = f"least({WINDOWS_PER_SPLIT}, high - low)"
    boundary_sql = f"int(low + bigint(high - low) * ({{}}) div {n_parts_sql})".format
    exploded = members.selectExpr("*", f"explode(sequence(1, {n_parts_sql})) AS part")
    windows = exploded.selectExpr(
        "word",
        "n",
        "base",
        f"{boundary_sql('part - 1')} AS low",
        f"{boundary_sql('part')} AS high",
    )
    return windows.selectExpr(
        "*", "xxhash64(left(word, low), right(word, base - high)) AS outside"
    )


def _build_tiles(members: DataFrame) -> DataFrame:
    """Build one row per block pair in a bucket. ``side`` marks a word's block: -1 or 1, or 0 in a single-block tile."""
    replicated = members.selectExpr(
        "*",
        "int(pmod(xxhash64(word), n_blocks)) AS block",
        "explode(sequence(0, n_blocks - 1)) AS partner",
    )
    tiles = replicated.groupBy(
        *_BUCKET_KEYS, least("block", "partner"), greatest("block", "partner")
    ).agg(
        expr(
            "collect_list(struct(word, n, tinyint(sign(block - partner)) AS side)) AS members"
        ),
        expr("bool_or(length(word) = base) AS has_shorter"),
    )
    return tiles.filter("has_shorter AND size(members) > 1").select(
        "base", "low", "high", "members"
    )


def _compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tiles in filter(len, batches):
        members = pa.RecordBatch.from_struct_array(tiles["members"].flatten())
        frequency_order = pc.sort_indices(
            members, [("n", "descending"), ("word", "ascending")]
        ).to_numpy()
        ranks = np.argsort(frequency_order)
        n_neighbours = np.zeros(len(members), np.int64)
        best_rank = np.full(len(members), len(members))
        for left, right in _find_single_edit_pairs(tiles, members):
            endpoints = np.append(left, right)
            np.add.at(n_neighbours, endpoints, 1)
            np.minimum.at(best_rank, endpoints, ranks[np.append(right, left)])
        matched_idx = np.flatnonzero(n_neighbours)
        top_neighbours = members.take(frequency_order[best_rank[matched_idx]])
        columns = (
            members["word"].take(matched_idx),
            n_neighbours[matched_idx],
            pc.negate(top_neighbours["n"]),
            top_neighbours["word"],
        )
        yield pa.record_batch(list(columns), ["word", "n_near", "rarity", "commonest"])
    tasks.release_memory()


def _find_single_edit_pairs(
    tiles: pa.RecordBatch, members: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices in ``members`` of word pairs at edit distance 1, one batch of same-shaped tiles at a time."""
    base, low, high = (tiles[name].to_numpy() for name in ("base", "low", "high"))
    bounds = arrays.sizes_to_bounds(tiles["members"].value_lengths().to_numpy())
    sides = members["side"].to_numpy()
    code_points, word_bounds = arrays.to_code_points(arrays.strings(members["word"]))
    lengths = np.diff(word_bounds)
    # A tile's rows are its words of the base length, and its columns are all its words.
    base_word_idx = np.flatnonzero(
        lengths == base[arrays.bounds_to_parent_indices(bounds)]
    )
    row_bounds = np.searchsorted(base_word_idx, bounds)
    for tile_batch, (n_rows, n_columns, width) in _batch_tiles_by_shape(
        np.diff(row_bounds), np.diff(bounds), base + 1
    ):
        (row_idx, row_mask), (columns, column_mask) = (
            _padded_ranges(row_bounds, tile_batch, n_rows),
            _padded_ranges(bounds, tile_batch, n_columns),
        )
        rows, columns = base_word_idx[row_idx][:, :, None], columns[:, None, :]
        prefix_len, suffix_len = (
            (
                _code_point_matrix(code_points, word_bounds, rows, width, step)
                != _code_point_matrix(code_points, word_bounds, columns, width, step)
            ).argmax(axis=-1)
            for step in (1, -1)
        )
        is_match = (
            (prefix_len + suffix_len >= lengths[columns] - 1)
            & row_mask[:, :, None]
            & column_mask[:, None, :]
        )
        tile, row, column = np.nonzero(is_match)
        left = rows[tile, row, 0]
        right = columns[tile, 0, column]
        tile_idx = tile_batch[tile]
        # A doubled letter can be inserted in several windows, so assign the pair to the window of the first mismatch.
        edit_pos = np.minimum(prefix_len[is_match], base[tile_idx] - 1)
        belongs_to_tile = (
            (low[tile_idx] <= edit_pos)
            & (edit_pos < high[tile_idx])
            & (sides[left] == -sides[right])
        )
        should_emit = belongs_to_tile & (
            (left < right) | (lengths[left] < lengths[right])
        )
        yield left[should_emit], right[should_emit]


def _batch_tiles_by_shape(
    n_rows: np.ndarray, n_columns: np.ndarray, widths: np.ndarray
) -> Iterator[tuple[np.ndarray, list[int]]]:
    """Group tiles by shape after padding to powers of two, and yield batches of about ``CELLS_PER_BATCH`` cells."""
    padded_sizes = [
        1 << np.ceil(np.log2(sizes)).astype(np.int64) for sizes in (n_rows, n_columns)
    ]
    shapes, shape_ids = np.unique(
        np.column_stack([*padded_sizes, widths]), axis=0, return_inverse=True
    )
    for shape_id, shape in enumerate(shapes):
        tile_idx = np.flatnonzero(shape_ids == shape_id)
        batch_size = max(1, CELLS_PER_BATCH // shape.prod())
        for start in range(0, len(tile_idx), batch_size):
            yield tile_idx[start : start + batch_size], shape.tolist()


def _padded_ranges(
    bounds: np.ndarray, parent_idx: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each parent's item indices, padded to ``size`` by repeating the last index, and a validity mask."""
    indices = bounds[parent_idx, None] + np.arange(size)
    last = bounds[parent_idx + 1, None] - 1
    return np.minimum(indices, last), indices <= last


def _code_point_matrix(
    code_points: np.ndarray,
    bounds: np.ndarray,
    word_idx: np.ndarray,
    width: int,
    step: int,
) -> np.ndarray:
    """Return each word's code points along a new last axis, reversed if ``step`` is -1, and padded to ``width``."""
    starts = bounds[word_idx, None]
    ends = bounds[word_idx + 1, None]
    indices = (starts if step > 0 else ends - 1) + step * np.arange(width)
    return np.where(
        np.arange(width) < ends - starts,
        code_points.take(indices, mode="clip"),
        _PADDING,
    )
