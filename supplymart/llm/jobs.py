"""Jobs that run each corpus operator on its input table in a data directory, using production settings."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    create_map,
    expr,
    floor,
    get,
    inline_outer,
    lit,
    posexplode,
    sha2,
    transform,
    try_add,
    try_element_at,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from supplymart.llm import (
    jaccard,
    language,
    licenses,
    minhash,
    mixing,
    packing,
    pii,
    quality,
    token_counts,
    token_ids,
    toxicity,
    whitening,
)
from supplymart.llm.pii_examples import build_seed_examples
from supplymart.operators.shuffles import spread
from supplymart.workspace import store

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"

# Embeddings are converted to positive fixed-point numbers so that sums do not depend on row order.
FIXED_POINT_SCALE = 1024
FIXED_POINT_OFFSET = 100_000

# Source-to-domain mapping for sources that are budgeted separately from web data.
SOURCE_DOMAINS = {
    "src15": "books",
    "src16": "books",
    "src17": "books",
    "src18": "reference",
    "src19": "reference",
}
DEFAULT_DOMAIN = "web"
# Sources are weighted equally within a language, so one large source cannot dominate it.
RECIPE = mixing.MixtureConfig(
    weights={
        "domain": {"web": 7, "books": 2, "reference": 1},
        "lang": {"en": 50, "de": 18, "fr": 17, "es": 15},
    },
    size=1.0,
    max_epochs=4,
    seed=17,
)
SINGLE_PASS_RECIPE = replace(RECIPE, size=0.8, max_epochs=1)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. One fifth of the documents are ``held_out`` from training for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = _fold(5) == 0
    model = toxicity.fit(docs, read_labels(spark, data_dir).filter(~held_out))
    scored_df = toxicity.score(docs.select("doc_id", "text"), model)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "n_insults"
    )


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    domains: Mapping[str, str] = SOURCE_DOMAINS,
) -> DataFrame:
    """Build the training mixture, with one row per document and epoch. ``domains`` maps sources to domains."""
    input_df = store(
        prepare_mixing_input(
            with_domain(read_documents(spark, data_dir), domains), tokenizer_dir
        )
    )
    return mixing.mix(input_df, RECIPE)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    return build_packing_manifest(read_documents(spark, data_dir), tokenizer_dir)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = read_documents(spark, data_dir)
    return quality.assess_quality(
        docs.select("doc_id", "text"), quality.fit_reference_profiles(docs)
    ).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One quarter of the documents are ``held_out`` from training."""
    docs = read_documents(spark, data_dir)
    held_out = _fold(4) == 2
    predictions_df = language.detect_language(
        docs.select("doc_id", "text"), language.fit(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the first document with an identical shingle set."""
    return jaccard.similarity_classes(read_documents(spark, data_dir)).drop("n_rows")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license notice. Documents without a notice get one row with null notice fields."""
    return licenses.scan(read_documents(spark, data_dir)).select(
        "doc_id", inline_outer("licenses")
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document."""
    path = token_ids.resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    vocabulary = token_counts.UnigramVocabulary.from_sentencepiece(path)
    return token_counts.count_tokens(
        read_documents(spark, data_dir), vocabulary
    ).select("doc_id", "n_tokens")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: pattern match counts by kind, a hash of those matches, and all spans as text."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    pii_df = pii.find(
        read_documents(spark, data_dir), pii.fit(build_seed_examples(spark))
    )
    pattern_matches_df = pii_df.withColumn(
        "certain", F.filter("pii", lambda span: span["by_pattern"])
    )
    return pattern_matches_df.select(
        "doc_id",
        *[
            expr(f"bigint(size(filter(certain, it -> it.kind = '{kind}'))) AS n_{kind}")
            for kind in pii.PATTERN_KINDS
        ],
        sha2(serialize_spans(col("certain")), 256).alias("base_sha256"),
        serialize_spans(col("pii")).alias("spans"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight whitened components of each valid embedding, one per row, with fit diagnostics."""
    return build_whitening_report(
        spread(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id")
    )


def word_pair_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a word-bigram similarity threshold of 0.8 and flag the one to keep in each cluster."""
    return minhash.duplicate_classes(
        read_documents(spark, data_dir), threshold=0.8, width=2
    )


def build_whitening_report(embeddings: DataFrame) -> DataFrame:
    """Whiten each ``embedding`` in fixed point and return one row per ``vec_id`` and ``component``.

    ``deviation`` is the squared distance from the mean times the square of ``n``, the number of vectors; it is exact,
    or null on bigint overflow. Vectors that ``whitening.fit`` excludes or that overflow fixed point are dropped.
    Duplicate and null ids are preserved, other columns are ignored, and empty input produces empty output.
    """

    def to_fixed_point(value: Column) -> Column:
        scaled = value.cast("double") * FIXED_POINT_SCALE
        return when(F.abs(scaled) < 2.0**62, floor(scaled) + FIXED_POINT_OFFSET)

    vectors_df = store(
        embeddings.select(
            "vec_id", transform("embedding", to_fixed_point).alias("embedding")
        )
    )
    model = whitening.fit(vectors_df)
    n = lit(model.count).cast("bigint")
    sums = lit(list(map(str, model.sums))).try_cast("array<bigint>")
    offsets = zip_with(
        "embedding",
        sums,
        lambda value, total: try_subtract(try_multiply(n, value), total),
    )
    deviation = aggregate(
        offsets, n * 0, lambda acc, offset: try_add(acc, try_multiply(offset, offset))
    )
    whitened_df = store(
        whitening.whiten(vectors_df, model).select(
            "vec_id", deviation.alias("deviation"), "whitened"
        )
    )
    return whitened_df.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        expr("pos + 1 AS component"),
        n.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        lit(whitening.identity_error(whitened_df)).alias("identity_error"),
    )


def prepare_mixing_input(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's mixture hierarchy columns and training token count."""
    path = token_ids.resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    return token_ids.with_token_count(docs, path).select(
        "doc_id", *RECIPE.levels, "n_tokens"
    )


def with_domain(
    docs: DataFrame, domains: Mapping[str, str] = SOURCE_DOMAINS
) -> DataFrame:
    """Set ``domain`` by looking up ``source``. Null or unmapped sources fall back to ``DEFAULT_DOMAIN``."""
    domain_map = create_map(
        *(lit(name) for pair in domains.items() for name in pair)
    ).cast("map<string, string>")
    return docs.withColumn(
        "domain", coalesce(try_element_at(domain_map, "source"), lit(DEFAULT_DOMAIN))
    )


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split ``docs`` into chunks of training tokens and add the CRC-32 of each chunk's ``ids``."""
    chunks_df = packing.chunk_documents(
        docs, token_ids.resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the chunks of ``docs`` into sequences, keeping each chunk's checksum instead of its token ids."""
    return packing.pack_chunks(build_training_chunks(docs, tokenizer_dir).drop("ids"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def _fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
