"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the source table directory. All but the last preserve
the input columns, whatever their names. Every stage processes texts without truncation and returns an empty DataFrame
for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from supplymart.llm import jaccard, jobs, mixing, packing, pii, toxicity
from supplymart.llm.pii_examples import build_seed_examples
from supplymart.llm.tasks import row_as_struct
from supplymart.operators.shuffles import spread
from supplymart.workspace import store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.5 or higher by a model trained on the ``sf_dir`` labels. Keep null and empty texts."""
    model = toxicity.fit(
        jobs.read_documents(spark, sf_dir), jobs.read_labels(spark, sf_dir)
    )
    scored_df = toxicity.score(
        spread(docs, "doc_id").select(row_as_struct(docs), "text"), model
    )
    return scored_df.filter("predicted = 0").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per near-duplicate cluster.

    The similarity threshold is inclusive. Texts with no words and rows with a null id are always kept.
    """
    return jaccard.deduplicate_documents(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type, using the first match where spans overlap.

    All rows are kept and null texts stay null. ``n_chars`` is recomputed if the column exists.
    """
    masked_df = pii.redact(spread(docs, "doc_id"), pii.fit(build_seed_examples(spark)))
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement to 80% of the tokens, matching the target weights as closely as possible.

    A null language or source forms its own stratum. Rows with the same id and stratum are kept or dropped together,
    and ties between documents are broken by a seeded ordering of the ids.
    """
    plan = mixing.plan_mixture(
        jobs.prepare_mixing_input(jobs.with_domain(docs)), jobs.SINGLE_PASS_RECIPE
    )
    with_domain_df = jobs.with_domain(
        docs.select(row_as_struct(docs), "doc_id", "lang", "source")
    )
    return mixing.sample_documents(
        with_domain_df, plan, jobs.SINGLE_PASS_RECIPE
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ``ids``, its sequence and its offset in that sequence.

    A null or empty text becomes a single end-of-text token, ties in length are broken by id, and duplicate rows are all
    packed. Other columns are ignored.
    """
    return packing.pack_chunks(jobs.build_training_chunks(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    If ``output_dir`` (a new directory) is set, also write the ``documents`` that were packed and their assembled
    ``sequences`` to it.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        stage_input_df = docs
        docs = store(stage(spark, docs, sf_dir))
    if output_dir:
        stage_input_df.write.parquet(f"{output_dir}/documents.parquet")
        packing.assemble_sequences(docs).write.parquet(
            f"{output_dir}/sequences.parquet"
        )
    return docs
