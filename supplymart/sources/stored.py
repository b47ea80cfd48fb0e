"""Tables stored as plain Parquet or CSV directories that any tool can read.

Spark's overwrite mode deletes before writing, so an interrupted job would lose the table, and it cannot overwrite
its own input. Instead, new data is staged under ``_incoming`` and then renamed into place, either as a whole table
or partition by partition. A replaced partition is deleted only if the current run wrote it. All other replaced data
is archived under ``_replaced``, which is never read and can be purged by a retention policy at any time.

Concurrent writers to the same table are not supported.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod
from pyspark.sql.types import StructType

from supplymart.concurrency import map_concurrently
from supplymart.operators.shuffles import EVEN_BUCKETS
from supplymart.sources import catalog, files
from supplymart.sources.catalog import BucketSpec, ExternalTable
from supplymart.sources.schemas import SourceError
from supplymart.workspace import checkpoint

# Written last, as the commit marker. Holds the schema, which cannot be inferred for empty or CSV tables.
_SCHEMA_FILE = "_schema.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# DDL for registering the table from a SQL client.
DDL_FILE = "_table.sql"

# Each bucket is read by a single task, so bucketing is ignored if a key exceeds both this row count and the size
# of this many average buckets.
HOT_KEY_ROWS = 1_000_000
HOT_KEY_BUCKETS = 2

# Write-time metric that lets a table report its row count without a scan.
ROW_COUNT = {"rows": "count(*)"}


@dataclass
class StoredTable:
    """A table at ``path``, optionally partitioned by one date, numeric or simple string column.

    ``_incoming`` and ``_replaced`` are siblings of the table directory, so readers never see duplicate rows.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self._folder, _, self._name = (
            self.path if "/" in self.path else f"./{self.path}"
        ).rpartition("/")
        self._incoming, self._replaced = (
            f"{self._folder}/{subdir}/{self._name}"
            for subdir in ("_incoming", "_replaced")
        )
        self._written_here: set[str] = set()

    def exists(self) -> bool:
        return files.exists(self.spark, f"{self.path}/{_SCHEMA_FILE}")

    def declare(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            files.create_text(
                self.spark,
                f"{self.path}/{_SCHEMA_FILE}",
                json.dumps({"schema": schema.jsonValue()}),
            )

    def read(self) -> DataFrame:
        """Read the table. Joins and aggregations on a bucket key avoid a shuffle unless the key is skewed."""
        layout = self._layout(self._current())
        if not layout.buckets:
            return self._scan(layout.schema, [self.path])
        return layout.read(self.spark, self._folder).withMetadata(
            layout.buckets.key, EVEN_BUCKETS
        )

    def read_partitions(self, values: list) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        partition_dirs = set(map(self._partition_folder, values)) & set(
            map(self._partition_folder, self.partitions())
        )
        schema = self._layout(self._current()).schema
        if not partition_dirs:
            return self.spark.range(0).select(
                *(
                    lit(None).cast(column.dataType).alias(column.name)
                    for column in schema
                )
            )
        return self._scan(
            schema, [f"{self.path}/{name}" for name in sorted(partition_dirs)]
        )

    def figures(self) -> dict[str, int]:
        """Return the ``measures`` recorded during the last full overwrite."""
        return self._current().get("figures", {})

    def row_count(self) -> int:
        """Return the recorded ``ROW_COUNT``, or scan if missing. Only valid for tables always overwritten in full."""
        metrics = self.figures()
        return metrics["rows"] if "rows" in metrics else self.read().count()

    def partitions(self) -> list[str]:
        """List the partition values as they appear in directory names."""
        folders = files.glob_paths(self.spark, f"{self.path}/{self.partition_by}=*")
        return [folder.rpartition("=")[2] for folder in folders]

    def replace(
        self,
        rows: DataFrame,
        run_id: str | None = None,
        buckets: BucketSpec | None = None,
        measures: Mapping[str, str] | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the table with ``rows``, unless it was already written by ``run_id``.

        ``measures`` maps metric names to SQL count expressions observed during the write. Disable ``rebalance`` to
        avoid a shuffle when the rows come from a table with the same partitioning.
        """
        self.finish_stopped_write()
        if (
            run_id is None
            or not self.exists()
            or self._current().get("run_id") != run_id
        ):
            self._write(
                self._by_file(rows, buckets) if rebalance else rows,
                buckets,
                measures or {},
                run_id=run_id,
            )

    def replace_partitions(self, rows: DataFrame, values: Iterable) -> None:
        """Overwrite the partitions present in ``rows`` and clear any others in ``values``. The rest are unchanged."""
        self.finish_stopped_write()
        self._write(
            self._by_file(rows, None),
            None,
            {},
            cleared=list(map(self._partition_folder, values)),
        )

    def upsert(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing_rows, changes)``.

        A key must always map to the same partition. Changes may be replayed after a failure, so ``merge_fn``
        must be idempotent.
        """
        self.finish_stopped_write()
        changes = checkpoint(changes)
        affected_partitions = [
            row[0] for row in changes.select(self.partition_by).distinct().collect()
        ]
        if not self.exists():
            self.replace_partitions(
                merge_fn(changes.limit(0), changes), affected_partitions
            )
        elif affected_partitions:
            self.replace_partitions(
                merge_fn(self.read_partitions(affected_partitions), changes),
                affected_partitions,
            )

    def finish_stopped_write(self) -> None:
        """Commit any fully staged data that an interrupted job had not yet renamed into place."""
        for metadata_path in files.glob_paths(
            self.spark, f"{self._incoming}/*/{_SCHEMA_FILE}"
        ):
            staging_dir = metadata_path.rpartition("/")[0]
            self._move_in(staging_dir, self._set_aside)
            self._set_aside(staging_dir)

    def _write(
        self,
        rows: DataFrame,
        buckets: BucketSpec | None,
        measures: Mapping[str, str],
        **metadata: object,
    ) -> None:
        staging_dir = f"{self._incoming}/{uuid.uuid4().hex}"
        for column in rows.schema:
            if column.metadata == EVEN_BUCKETS:
                rows = rows.withMetadata(column.name, {})
        metrics = self._save(
            rows,
            staging_dir,
            buckets,
            {**measures, **(_build_skew_metrics(buckets.key) if buckets else {})},
        )
        metadata |= {"schema": rows.schema.jsonValue(), "figures": metrics}
        if buckets and metrics["hottest_key"] <= max(
            HOT_KEY_ROWS, HOT_KEY_BUCKETS * metrics["rows"] / buckets.count
        ):
            metadata["buckets"] = buckets
        if "cleared" in metadata:
            metadata["filled"] = [
                path.rpartition("/")[2]
                for path in files.glob_paths(self.spark, f"{staging_dir}/*=*")
            ]
        else:
            self._define(staging_dir, metadata)
        files.create_text(
            self.spark, f"{staging_dir}/{_SCHEMA_FILE}", json.dumps(metadata)
        )
        self._move_in(staging_dir, self._retire)
        self._written_here.update(
            f"{self.path}/{name}" for name in metadata.get("filled", ())
        )
        files.delete(self.spark, staging_dir)

    def _by_file(self, rows: DataFrame, buckets: BucketSpec | None) -> DataFrame:
        """Rebalance so that small partitions or buckets get one file each and large ones are split across tasks."""
        keys = [self.partition_by] if self.partition_by else []
        if buckets:
            with_bucket_id = rows.withColumn(
                "_bucket", pmod(F.hash(buckets.key), lit(buckets.count))
            )
            return with_bucket_id.hint("rebalance", *keys, "_bucket").drop("_bucket")
        return rows.hint("rebalance", *keys) if keys else rows

    def _save(
        self,
        rows: DataFrame,
        folder: str,
        buckets: BucketSpec | None,
        measures: Mapping[str, str],
    ) -> dict:
        observation = Observation()
        if measures:
            # Observe after the last shuffle so that retried tasks are not double-counted.
            rows = rows.observe(
                observation, *(expr(sql).alias(name) for name, sql in measures.items())
            )
        writer = (
            rows.write.format(self.file_format)
            .options(**self.options)
            .partitionBy(self.partition_by or [])
        )
        if buckets:
            catalog.save_bucketed(self.spark, writer, buckets, folder, self._folder)
        else:
            writer.save(folder)
        return observation.get if measures else {}

    def _move_in(
        self, staging_dir: str, remove_existing: Callable[[str], None]
    ) -> None:
        """Commit staged data by renaming it into place. Safe to retry after a failure."""
        metadata = self._description(staging_dir)
        if "cleared" not in metadata:
            destinations = {staging_dir: self.path}
        else:
            destinations = {
                f"{staging_dir}/{name}": f"{self.path}/{name}"
                for name in metadata["filled"]
            }
            for name in set(metadata["cleared"]) - set(metadata["filled"]):
                remove_existing(f"{self.path}/{name}")

        def move(source: str) -> None:
            if files.exists(self.spark, source):
                remove_existing(destinations[source])
                files.rename(self.spark, source, destinations[source])

        map_concurrently(self.spark, move, destinations)
        self._define(self.path, metadata)
        self.declare(StructType.fromJson(metadata["schema"]))

    def _define(self, folder: str, description: dict) -> None:
        if self.file_format == "parquet" and not files.exists(
            self.spark, f"{folder}/{DDL_FILE}"
        ):
            files.create_text(
                self.spark, f"{folder}/{DDL_FILE}", self._layout(description).script()
            )

    def _retire(self, folder: str) -> None:
        if folder in self._written_here:
            self._written_here.remove(folder)
            files.delete(self.spark, folder)
        else:
            self._set_aside(folder)

    def _set_aside(self, folder: str) -> None:
        if files.exists(self.spark, folder):
            files.rename(
                self.spark,
                folder,
                f"{self._replaced}/{uuid.uuid4().hex}/{folder.rpartition('/')[2]}",
            )

    def _description(self, folder: str) -> dict:
        return json.loads(files.read_text(self.spark, f"{folder}/{_SCHEMA_FILE}"))

    def _current(self) -> dict:
        if not self.exists():
            raise SourceError(f"Nothing has been stored in {self.path}")
        return self._description(self.path)

    def _layout(self, description: dict) -> ExternalTable:
        buckets = (
            BucketSpec(*description["buckets"]) if "buckets" in description else None
        )
        return ExternalTable(
            self._name,
            StructType.fromJson(description["schema"]),
            self.partition_by,
            buckets,
        )

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        df = self.spark.read.schema(schema).load(
            folders, self.file_format, basePath=self.path, **self.options
        )
        return (
            df.selectExpr(*(f"`{name}`" for name in schema.names))
            if self.partition_by
            else df
        )

    def _partition_folder(self, value: object) -> str:
        return f"{self.partition_by}={_NULL_PARTITION if value is None else value}"


def _build_skew_metrics(key: str) -> dict[str, str]:
    """Build SQL metrics for the total row count and the approximate count of the most frequent non-null key.

    Nulls do not count as skew: they never match and sort first, so joins skip their row groups without reading them.
    """
    top_key_count = (
        f"get(filter(approx_top_k({key}, 2), it -> it.item IS NOT NULL), 0).count"
    )
    return {"rows": "count(*)", "hottest_key": f"coalesce({top_key_count}, 0)"}
