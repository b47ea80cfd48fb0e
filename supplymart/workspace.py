"""Shared storage for intermediate results, so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, partial
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from supplymart.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder that lasts as long as
    this process.
    """
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _get_process_temp_dir().name


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, for jobs run without an explicit output location."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, truncating the lineage."""
    sc = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    if urlparse(folder).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(folder)
    return rows.checkpoint()


def store(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a new Parquet table, in the shared directory by default, and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning, and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{folder or get_shared_folder(spark)}/table-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``store`` function whose tables are deleted when the context exits."""
    with files.temporary_folder(spark, get_shared_folder(spark), purpose) as folder:
        yield partial(store, folder=folder)


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="supplymart-", ignore_cleanup_errors=True)
