"""Helpers that start streaming queries writing to the mart and await their termination.

Offsets and state are checkpointed inside the mart so that they stay consistent with its tables. Records can arrive
weeks late or be redelivered months later and must still be handled correctly, so no stream uses a watermark and
state is never evicted. Use the RocksDB state store, as configured in ``session.py``.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from supplymart.sources.mart import Mart
from supplymart.sources.stored import StoredTable


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a file stream.

    Without an ``interval``, the query processes all available files and terminates; a rerun processes only new
    files. With an interval such as ``"5 minutes"``, it runs until stopped.
    """

    max_files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def append_to_mart(
    stream: DataFrame, mart: Mart, table_name: str, trigger_config: Pace
) -> DataFrame:
    """Append new rows to a table through Spark's exactly-once file sink, and return the table."""
    table = mart.table(table_name)
    table.declare(stream.schema)
    _run_query(
        stream.writeStream.format("parquet")
        .partitionBy(table.partition_by)
        .option("path", table.path),
        mart,
        table_name,
        trigger_config,
    )
    return table.read()


def upsert_to_mart(
    stream: DataFrame,
    mart: Mart,
    table_name: str,
    trigger_config: Pace,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Upsert the rows updated by each micro-batch, rewriting only the affected partitions, and return the table."""
    table = mart.table(table_name)
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df, merge_fn)
    )
    _run_query(writer, mart, table_name, trigger_config)
    table.declare(stream.schema)
    return table.read()


def apply_batches_to_mart(
    stream: DataFrame,
    mart: Mart,
    table_name: str,
    trigger_config: Pace,
    write_batch: Callable[[StoredTable, DataFrame, int], None],
) -> DataFrame:
    """Call ``write_batch(table, batch_df, batch_id)`` for each micro-batch, and return the table.

    Unlike a stream-static join, the callback can read only the part of a static table that the batch needs. After an
    interruption, the last batch is replayed with the same batch ID.
    """
    table = mart.table(table_name)
    _run_query(
        stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: write_batch(table, batch_df, batch_id)
        ),
        mart,
        table_name,
        trigger_config,
    )
    if not table.exists():
        write_batch(table, mart.spark.createDataFrame([], stream.schema), -1)
    return table.read()


def _run_query(
    writer: DataStreamWriter, mart: Mart, table_name: str, trigger_config: Pace
) -> None:
    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", f"{mart.path}/_streams/{table_name}")
        .trigger(**trigger_kwargs)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
