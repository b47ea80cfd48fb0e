"""String similarity measures.

Spark has no built-in Ratcliff/Obershelp ("gestalt") similarity, so it is implemented with Arrow UDFs.
"""

import sys
from collections.abc import Callable, Sequence
from functools import cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, arrow_udf, lit, regexp_extract_all

# Serialize the helpers along with the UDFs, so workers do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def trigrams(text: Column | str) -> Column:
    """Return the distinct code point trigrams, without padding."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...)).")))


def gestalt_similarity(title: Column | str, name: Column | str) -> Column:
    """Score two non-null strings as twice their matched length divided by their total length.

    Matches the longest common substring, breaking ties by earliest position in ``title``, then repeats on the
    text to its left and right. The score therefore depends on argument order.
    """

    @arrow_udf("double")
    def gestalt_udf(titles: pa.Array, names: pa.Array) -> pa.Array:
        return pa.array(
            map(_gestalt_score, _to_numpy(titles), _to_numpy(names)), pa.float64()
        )

    return gestalt_udf(title, name)


def find_best_match(title: Column | str, names: Column | str) -> Column:
    """Return the ``index``, ``score`` and ``rounded`` score of the first name with the highest ``gestalt_similarity``.

    The number of characters two strings share gives an upper bound on their score. Candidates are scored in descending
    order of that bound until none can beat the best match, which usually takes one full comparison, not one per name.
    """
    result_type = pa.struct(
        {"index": pa.int32(), "score": pa.float64(), "rounded": pa.float64()}
    )

    @arrow_udf("index int, score double, rounded double")
    def best_match_udf(titles: pa.Array, name_lists: pa.Array) -> pa.Array:
        get_name_chars = cache(_characters)
        best_matches = [
            None if candidates is None else _best(text, candidates, get_name_chars)
            for text, candidates in zip(_to_numpy(titles), _to_numpy(name_lists))
        ]
        return pa.array(best_matches, result_type)

    return best_match_udf(title, names)


def _to_numpy(column: pa.Array):
    return column.to_numpy(zero_copy_only=False)


def _match_ratio(matched_length: int, left: str, right: str) -> float:
    return 2 * matched_length / (len(left) + len(right)) if left or right else 1.0


def _characters(text: str) -> set[tuple[str, int]]:
    """Return the text's character multiset as (character, occurrence index) pairs."""
    return {
        (character, n) for character in set(text) for n in range(text.count(character))
    }


def _best(
    title: str, names: Sequence[str], get_name_chars: Callable[[str], set]
) -> tuple[int, float, float]:
    """Find the best match, comparing candidates as (score, -index) so that ties go to the lowest index."""
    title_chars = _characters(title)
    bounds = [
        (_match_ratio(len(title_chars & get_name_chars(name)), title, name), -i)
        for i, name in enumerate(names)
    ]
    best = (-1.0, 0)
    for bound, neg_index in sorted(bounds, reverse=True):
        if (bound, neg_index) < best:
            break
        best = max(best, (_gestalt_score(title, names[-neg_index]), neg_index))
    score, neg_index = best
    # Python's round() uses the exact binary value, whereas Spark's uses its shortest decimal representation.
    return -neg_index, score, round(score, 3)


def _gestalt_score(title: str, name: str) -> float:
    matched_length, pending = 0, [(title, name)]
    while pending:
        left, right = pending.pop()
        if left in right or right in left:
            matched_length += min(len(left), len(right))
            continue
        # Find the longest common substring: slide a window over left, widening it while right still contains it.
        start = size = 0
        for end in range(1, len(left) + 1):
            if left[end - size - 1 : end] in right:
                size += 1
                start = end - size
        if size:
            before, _, after = right.partition(left[start : start + size])
            pending += [(left[:start], before), (left[start + size :], after)]
            matched_length += size
    return _match_ratio(matched_length, title, name)
