"""Pack tokenised documents into training sequences, splitting only documents that exceed the sequence length."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from supplymart.llm import bin_completion, tasks, token_ids
from supplymart.operators.shuffles import broadcast_if_small, skew_safe_join
from supplymart.workspace import store

SEQUENCE_LENGTH = 4096
END_OF_TEXT = 1
CHUNKS_PER_SHARD = 20_000
_POSITION_COLUMNS = ("sequence_id", "offset")


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = END_OF_TEXT,
) -> DataFrame:
    """Tokenise each text in full, append ``eos_id``, and split the ids into chunks of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). A null or empty text yields one chunk containing only ``eos_id``. Every row is
    chunked independently, including duplicates and rows with a null id. Other columns are ignored.
    """
    tasks.prepare_session(docs.sparkSession)
    eos_bytes = np.array([eos_id], token_ids.ID_TYPE).tobytes()
    bytes_per_id = token_ids.ID_TYPE.itemsize

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, doc_ids in tasks.iter_slices(batch["text"], batch["doc_id"]):
                ids, bounds = token_ids.encoder(tokenizer_path).encode(texts)
                encoded_docs = [
                    part.tobytes() + eos_bytes for part in np.split(ids, bounds[1:-1])
                ]
                chunk_bytes = capacity * bytes_per_id
                chunks = [
                    [doc[i : i + chunk_bytes] for i in range(0, len(doc), chunk_bytes)]
                    for doc in encoded_docs
                ]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "pieces": pa.array(chunks, pa.list_(pa.binary())),
                    }
                )

    texts = docs.select(col("doc_id").cast("bigint"), tasks.text_or_empty())
    chunks = texts.mapInArrow(chunk_batches, "doc_id bigint, pieces array<binary>")
    return chunks.selectExpr("doc_id", "posexplode(pieces) AS (piece, ids)").selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(ids) div {bytes_per_id} AS length",
        "ids",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pieces_per_shard: int = CHUNKS_PER_SHARD,
    steps_per_chunk: int | None = bin_completion.STEPS_PER_ITEM,
) -> DataFrame:
    """Bin-pack chunks into the fewest sequences found, adding ``sequence_id`` and a contiguous, zero-based ``offset``.

    ``chunks`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Existing ``sequence_id`` and
    ``offset`` columns are replaced; others pass through. Chunks are hash-partitioned into shards of about
    ``pieces_per_shard``. Each shard has the corpus's length distribution and is packed by bin completion in one task,
    so sharding wastes less than one sequence per shard. ``steps_per_chunk`` is the search budget; with None, the
    search runs until the result is proven optimal. Chunks of equal length are assigned in id order. Duplicate rows
    are all packed, and salted across shards if there are many. Empty input produces empty output.
    """
    tasks.prepare_session(chunks.sparkSession)
    key_columns = [
        xxhash64("doc_id", "piece").alias("key"),
        monotonically_increasing_id().alias("row_no"),
    ]
    stored = store(
        chunks.select(
            *key_columns,
            "doc_id",
            "piece",
            "length",
            tasks.row_as_struct(chunks.drop(*_POSITION_COLUMNS)),
        )
    )
    n_shards = max(1, math.ceil(stored.count() / pieces_per_shard))
    hot_keys = (
        stored.groupBy("key")
        .count()
        .filter(col("count") > max(1, pieces_per_shard // 10))
    )
    shard = pmod(
        xxhash64("key", when(col("count").isNotNull(), col("row_no"))), lit(n_shards)
    )

    def pack_shard(key: tuple, group: pa.Table) -> pa.Table:
        rows = group.sort_by(
            [("length", "ascending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        bins = bin_completion.pack(
            rows["length"].to_numpy().tolist(), capacity, steps_per_chunk
        )
        length_order = np.argsort(np.concatenate(bins), kind="stable")
        bin_ids = np.repeat(np.arange(len(bins)), [len(sizes) for sizes in bins])
        offsets = np.concatenate([np.cumsum(sizes) - sizes for sizes in bins])
        sequence_ids = bin_ids[length_order] * n_shards + key[0].as_py()
        return pa.table(
            [rows["row_no"], sequence_ids, offsets[length_order]],
            ["row_no", *_POSITION_COLUMNS],
        )

    # The search needs no payload, so shards are small but CPU-heavy. Set the partition count to the shard count.
    sharded = skew_safe_join(stored.drop("row"), hot_keys, "key", "left").withColumn(
        "shard", shard
    )
    shards = sharded.repartition(n_shards, "shard").groupBy("shard")
    positions = store(
        shards.applyInArrow(
            pack_shard, "row_no bigint, sequence_id bigint, offset bigint"
        )
    )
    return stored.join(broadcast_if_small(positions), "row_no").select(
        "row.*", *_POSITION_COLUMNS
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate chunks in offset order into one row per ``sequence_id``, with ``ids``, ``length`` and ``doc_ids``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(
        sorted_chunks, F.sum("length").alias("length")
    )
    ids_sql = (
        "aggregate(pieces, binary(''), (ids, piece) -> concat(ids, piece.ids)) AS ids"
    )
    return sequences.selectExpr(
        "sequence_id", ids_sql, "length", "pieces.doc_id AS doc_ids"
    )
