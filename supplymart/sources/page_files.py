"""Read crawled pages saved as ``CITY/FETCH_ID.html``, one file per page.

Spark's built-in file readers keep the full file index on the driver, which does not scale to the size of a crawl.
Here the file listing is a DataFrame instead: tasks list the folders breadth-first, and the files are then
repartitioned evenly across the read tasks, regardless of skew between cities.
"""

import logging
import math
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, split_part, substring_index

from supplymart.operators.levels import union_all
from supplymart.sources import files
from supplymart.workspace import store

log = logging.getLogger(__name__)

PAGE_SUFFIX = ".html"
BYTES_PER_TASK = 128 << 20
BYTES_PER_BATCH = 8 << 20
# Opening a file takes about as long as reading this many bytes.
FILE_OPEN_COST_BYTES = 64 << 10
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read page files recursively, one row each, with the raw ``html`` and ``fetch_id`` and ``city`` from the path.

    Files and folders whose names start with a dot or an underscore are skipped. Tasks read the files through Arrow,
    falling back to Spark's ``binaryFile`` reader for filesystems that only Hadoop can open.
    """
    files.require_path(spark, folder)
    source = _open_with_arrow(files.qualify_path(spark, folder))
    pages_df = (
        _read_with_arrow(_list_pages(spark, *source), source[0])
        if source
        else _read_with_hadoop(spark, folder)
    )
    return pages_df.select(
        substring_index(substring_index("path", "/", -1), ".", 1)
        .try_cast("bigint")
        .alias("fetch_id"),
        split_part("path", lit("/"), lit(-2)).alias("city"),
        col("content").cast("string").alias("html"),
    )


def _open_with_arrow(uri: str) -> tuple[fs.FileSystem, str] | None:
    scheme, _, rest = uri.partition(":")
    try:
        filesystem, root = fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
        )
        return (
            (filesystem, root)
            if filesystem.get_file_info(root).type == fs.FileType.Directory
            else None
        )
    except (OSError, pa.ArrowException) as error:
        log.warning(
            "Arrow cannot open %s, so its files are listed on the driver: %s",
            uri,
            error,
        )
        return None


def _list_pages(spark: SparkSession, system: fs.FileSystem, root: str) -> DataFrame:
    """Return the ``path`` and ``size`` of every page file under ``root``."""
    suffix = PAGE_SUFFIX

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            visible = (
                info
                for info in system.get_file_info(fs.FileSelector(folder))
                if info.base_name[0] not in "._"
            )
            entries = [
                info
                for info in visible
                if info.type == fs.FileType.Directory or info.path.endswith(suffix)
            ]
            paths = pa.array([info.path for info in entries], pa.string())
            sizes = [info.size for info in entries]
            yield from pa.table(
                {"path": paths, "size": pa.array(sizes, pa.int64())}
            ).to_batches(10_000)

    folders_df = spark.range(1, numPartitions=1).select(lit(root).alias("path"))
    level_dfs = []
    while True:
        listing_df = store(
            folders_df.mapInArrow(list_folders, "path string, size bigint")
        )
        level_dfs.append(listing_df.filter("size IS NOT NULL"))
        n_folders = listing_df.filter("size IS NULL").count()
        if not n_folders:
            return union_all(level_dfs)
        folders_df = listing_df.filter("size IS NULL").repartition(
            min(n_folders, spark.sparkContext.defaultParallelism)
        )


def _read_with_arrow(listing_df: DataFrame, system: fs.FileSystem) -> DataFrame:
    batch_bytes = BYTES_PER_BATCH

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, path in enumerate(batch["path"].to_pylist(), 1):
                with system.open_input_stream(path, compression=None) as file:
                    contents.append(file.readall())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= batch_bytes or end == len(batch):
                    yield pa.record_batch(
                        {
                            "path": batch["path"][end - len(contents) : end],
                            "content": contents,
                        }
                    )
                    contents, buffered_bytes = [], 0

    cost_bytes = (
        listing_df.agg(F.sum(col("size") + FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    n_tasks = max(
        math.ceil(cost_bytes / BYTES_PER_TASK),
        listing_df.sparkSession.sparkContext.defaultParallelism,
    )
    return listing_df.repartition(n_tasks, "path").mapInArrow(
        read_files, "path string, content binary"
    )


def _read_with_hadoop(spark: SparkSession, folder: str) -> DataFrame:
    pages_df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=f"*{PAGE_SUFFIX}"
    )
    return pages_df.select("path", "content")
