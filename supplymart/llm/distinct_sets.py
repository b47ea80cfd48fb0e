"""Deduplicate a corpus into the distinct shingle sets that the near-duplicate operators compare."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, nvl, struct

from supplymart.llm import shingles
from supplymart.operators.shuffles import broadcast_if_small, skew_safe_join


@dataclass(frozen=True)
class DistinctSets:
    """``documents`` has one row per ``doc_id``, with ``set_id``, ``n_shingles``, ``n_rows`` and the sketch columns.

    ``set_id`` is the smallest id with that set. Rows that share an id are one document, represented by their
    largest set, whose digest is recorded in ``chosen``. Rows with a null id are dropped. The sets themselves are
    about as large as the texts and few are ever needed, so they are recomputed on demand rather than materialized.
    """

    texts: DataFrame
    width: int
    documents: DataFrame
    keep: Callable[[DataFrame], DataFrame]

    @classmethod
    def of(
        cls, docs: DataFrame, width: int, sketch: shingles.Sketch, materialize: Callable
    ) -> "DistinctSets":
        if width < 1:
            raise ValueError("A shingle needs a word")
        texts = docs.select(col("doc_id").cast("bigint"), "text").filter(
            "doc_id IS NOT NULL"
        )
        summaries = shingles.with_set_summary(texts, width, sketch)
        largest_set = F.max(struct(*summaries.drop(*texts.columns).columns)).alias(
            "largest"
        )
        per_doc = summaries.groupBy("doc_id").agg(
            largest_set, count("*").alias("n_rows")
        )
        return cls(
            texts,
            width,
            materialize(
                _assign_set_ids(
                    materialize(per_doc.select("doc_id", "largest.*", "n_rows"))
                )
            ),
            materialize,
        )

    @property
    def sets(self) -> DataFrame:
        """One representative row of ``documents`` for each non-empty set."""
        return self.documents.filter("doc_id = set_id AND n_shingles > 0")

    def fetch(self, set_ids: DataFrame) -> DataFrame:
        """Return ``set_id``, ``shingles`` and ``parity`` for each distinct id in the materialized table ``set_ids``."""
        matched_texts = skew_safe_join(
            self.texts,
            broadcast_if_small(set_ids.selectExpr("set_id AS doc_id")),
            "doc_id",
            "left_semi",
        )
        duplicate_ids = self.sets.filter("chosen IS NOT NULL").select(
            "doc_id", "chosen"
        )
        if not duplicate_ids.isEmpty():
            chosen_rows = shingles.with_set_summary(
                matched_texts.join(duplicate_ids, "doc_id"), self.width
            ).filter("digest = chosen")
            deduplicated = chosen_rows.select(*matched_texts.columns).dropDuplicates(
                ["doc_id"]
            )
            matched_texts = matched_texts.join(
                duplicate_ids, "doc_id", "left_anti"
            ).union(deduplicated)
        return self.keep(
            shingles.with_shingles(matched_texts, self.width).selectExpr(
                "doc_id AS set_id", "shingles", "parity"
            )
        )


def with_class_id(df: DataFrame, *component_mappings: DataFrame) -> DataFrame:
    """Add ``class_id`` by mapping ``set_id`` through each ``connected_components`` result in order."""
    df = df.withColumn("class_id", col("set_id"))
    for components in component_mappings:
        joined = skew_safe_join(
            df, components.toDF("class_id", "merged_id"), "class_id", "left"
        )
        df = joined.withColumn("class_id", nvl("merged_id", "class_id")).drop(
            "merged_id"
        )
    return df


def _assign_set_ids(summaries: DataFrame) -> DataFrame:
    digest_groups = (
        summaries.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id"), count("*"))
    )
    duplicate_sets = (
        digest_groups.toDF("digest", "set_id", "copies")
        .filter("copies > 1")
        .drop("copies")
    )
    set_columns = {
        "set_id": nvl("set_id", "doc_id"),
        "chosen": expr("IF(n_rows > 1, digest, NULL)"),
    }
    return (
        skew_safe_join(summaries, duplicate_sets, "digest", "left")
        .withColumns(set_columns)
        .drop("digest")
    )
