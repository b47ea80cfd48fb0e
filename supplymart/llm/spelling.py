"""Group rare spelling variants under a canonical spelling, using corpus-wide word frequencies."""

import string
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    nvl,
    regexp_extract_all,
    translate,
    try_multiply,
    when,
)

from supplymart.llm import single_edits, tasks
from supplymart.operators.shuffles import skew_safe_join
from supplymart.workspace import scratch_tables, store

# ASCII letters and the accented range of Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
# Shorter words are too often one edit away from an unrelated word.
MIN_LENGTH = 7
MIN_COUNT = 2
MIN_FREQUENCY_RATIO = 10


def extract_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` characters from ``letters``.

    ASCII letters are lowercased. Texts are read in full, and null or empty texts produce no words. Duplicate rows and
    rows with a null ID are processed like any other. Other columns are ignored.
    """
    matches = regexp_extract_all(
        tasks.text_or_empty(), lit(f"[{letters}]{{{min_length:d},}}"), 0
    )
    words = docs.select("doc_id", explode(matches).alias("word"))
    lowercased = translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return words.withColumn(
        "word", when(col("word").rlike("[A-Z]"), lowercased).otherwise(col("word"))
    )


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return the count ``n`` of each ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    Map-side aggregation prevents skew from very frequent words. Null words and other columns are ignored.
    """
    word_counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    return word_counts.filter(when(col("n") >= min_count, length("word")) >= min_length)


def group_variants(
    vocabulary: DataFrame,
    dominance: float = MIN_FREQUENCY_RATIO,
    tile_cells: int = single_edits.TILE_CELLS,
) -> DataFrame:
    """Map each ``word`` with count ``n`` to its likely correct spelling.

    Words are neighbours if they differ by one inserted, deleted or replaced code point, and ``n_near`` is the number
    of neighbours. ``form`` is the most frequent neighbour, with ties broken by code point order, provided that its
    count ``form_n`` is at least ``dominance`` times the word's count; otherwise both are null. ``root`` is the end
    of the chain of ``form`` mappings, or the word itself if it has no ``form``.

    Words are compared in full regardless of length. Counts of duplicate words are summed. Null and empty words, and
    words without a positive count, are dropped. Other columns are ignored, and empty input gives empty output.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be more common than its variants, so the dominance must be above 1"
        )
    counts = (
        vocabulary.filter("word <> ''")
        .groupBy("word")
        .agg(F.sum("n").cast("bigint").alias("n"))
        .filter("n > 0")
    )
    with scratch_tables(vocabulary.sparkSession, "spelling") as materialise:
        neighbours = single_edits.with_edit_neighbours(
            materialise(counts), materialise, tile_cells
        )
        is_variant = col("commonest_n") >= try_multiply("n", lit(dominance))
        form_columns = {
            "form": when(is_variant, col("commonest")),
            "form_n": when(is_variant, col("commonest_n")),
        }
        words = materialise(
            neighbours.withColumns(form_columns).drop("commonest", "commonest_n")
        )
        with_roots = words.join(
            _resolve_roots(words, materialise), "word", "left"
        ).withColumn("root", nvl("root", "word"))
        return store(with_roots.select("word", "form", "root", "n", "n_near", "form_n"))


def _resolve_roots(
    words: DataFrame, materialise: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Resolve the ``root`` of each word that has a ``form`` by pointer jumping.

    Counts strictly increase along a chain, so there are no cycles. Each iteration halves the chain length.
    """
    pointers = words.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        joined = materialise(
            skew_safe_join(pointers, pointers.toDF("root", "beyond"), "root", "left")
        )
        pointers = joined.selectExpr("word", "coalesce(beyond, root) AS root")
        if joined.filter("beyond IS NOT NULL").isEmpty():
            return pointers
