"""Small test corpora and edge-case rows that every operator must handle."""

import random
import re
import string
from collections.abc import Callable, Iterable
from itertools import combinations

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from supplymart import crosscheck
from tests.support import assert_rows_equal, make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\x00",
    "😀 किराना 漢字 é İß",
    "one two\nthree",
    "one two\nthree",
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def generate_text(seed: object, n_words: int, alphabet: str = "aeilmnorstu") -> str:
    """Generate random, mostly unique words with occasional line breaks."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )
    return "".join(word + rng.choice(" " * 11 + "\n") for word in words).strip()


def collect_ordered(df: DataFrame, column: str) -> list:
    return [
        row[column]
        for row in df.select("doc_id", column).toArrow().sort_by("doc_id").to_pylist()
    ]


def add_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus names commonly used for temporary columns."""
    conflicting_names = dict.fromkeys(
        [*names, "row", "size", "count", "key", "path", "a.b"]
    )
    return docs.select("*", *(lit("theirs").alias(name) for name in conflicting_names))


def assert_annotates_edge_cases(
    spark: SparkSession, operator: Callable[[DataFrame], DataFrame]
) -> None:
    """Assert that ``operator`` handles duplicate and null IDs, column name conflicts and empty input.

    It must keep every row, overwrite columns that conflict with its output, and preserve all other columns.
    """
    rows = [
        (1, "same text"),
        (1, "same text"),
        (None, "same text"),
        (2, None),
        (None, None),
    ]
    input_df = make_df(spark, "doc_id bigint, text string", rows)
    output_columns = operator(input_df).drop(*input_df.columns).columns
    annotated = operator(
        add_conflicting_columns(input_df, *(name.upper() for name in output_columns))
    ).toArrow()
    assert sorted(annotated.column_names) == sorted(
        [*add_conflicting_columns(input_df).columns, *output_columns]
    )
    assert (
        annotated["a.b"].to_pylist()
        == annotated["row"].to_pylist()
        == ["theirs"] * len(rows)
    )
    assert (
        len(
            {
                repr(row)
                for row in annotated.select(["text", *output_columns]).to_pylist()
            }
        )
        == 2
    )
    assert operator(input_df.limit(0)).collect() == []


def shingle_set(text, width):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_links(texts, threshold_pct, width):
    """Return each text's shingle count and component ID, and the similar pairs among distinct shingle sets."""
    sets = [shingle_set(text, width) for text in texts]
    component_ids, links = list(range(len(sets))), []
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
            if (sets.index(left), sets.index(right)) == (i, j):
                links.append((i, j, len(left & right) / len(left | right)))
    return [(n, len(sets[n]), component_ids[n]) for n in range(len(sets))], links


def generate_near_duplicates() -> list[str | None]:
    """Generate chains of near-duplicates through cumulative edits. About a third share a boilerplate suffix."""
    rng, texts = random.Random(5), []
    for cluster_id in range(12):
        variants = [generate_text(cluster_id, rng.choice([3, 8, 30, 90, 200])).split()]
        for _ in range(rng.choice([1, 5, 40])):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randint(0, 2)] = rng.choices(
                    "ab", k=rng.randint(0, 2)
                )
            variants.append(words)
        texts += [
            " ".join(words)
            + " all shops close at noon on public holidays" * (rng.random() < 0.33)
            for words in variants
        ]
    texts += [*EDGE_CASE_TEXTS, "ONE\ttwo  three", "É", "é"]
    return rng.sample(texts, len(texts))


def assert_job_matches_sql(spark: SparkSession, job: Callable, data_dir: str) -> None:
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    assert_rows_equal(
        job(spark, data_dir), connection.sql(crosscheck.get_report_sql(job)).fetchall()
    )
