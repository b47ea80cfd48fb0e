"""Register stored tables as external tables in the Spark catalog, enabling SQL access and bucketed joins.

Any catalog works, including the default in-memory one, because all metadata is rebuilt from the table folders.
No managed tables are created, so dropping a table or database never deletes data files.
"""

import hashlib
import uuid
from dataclasses import dataclass
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from supplymart.sources import files

# Stored DDL refers to the mart folder through this Spark SQL variable, so a mart can be moved or copied.
FOLDER_VARIABLE = "mart"
STATEMENT_TERMINATOR = ";\n"

_DDL_LOCK = Lock()


class BucketSpec(NamedTuple):
    """Bucketing layout: rows are hashed on ``key`` into ``count`` buckets and sorted by ``key`` within each file."""

    key: str
    count: int


@dataclass(frozen=True)
class ExternalTable:
    """Definition of an external Parquet table stored in the subfolder ``name``."""

    name: str
    schema: StructType
    partition_by: str | None
    buckets: BucketSpec | None

    def script(self) -> str:
        """Return idempotent DDL that exposes the table under its name in the current database."""
        statements = self._statements(self._entry, f"${{{FOLDER_VARIABLE}}}")
        statements.append(
            f"CREATE OR REPLACE VIEW {self.name} AS SELECT {self._columns} FROM {self._entry}"
        )
        return "".join(statement + STATEMENT_TERMINATOR for statement in statements)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        qualified_name = f"{get_or_create_database(spark, folder)}.{self._entry}"
        for statement in self._statements(
            qualified_name, get_sql_location(spark, folder)
        ):
            execute_ddl(spark, statement)
        return spark.sql(f"SELECT {self._columns} FROM {qualified_name}")

    @property
    def _columns(self) -> str:
        return ", ".join(f"`{name}`" for name in self.schema.names)

    @property
    def _layout(self) -> str:
        columns = ",\n".join(
            f"    `{field.name}` {field.dataType.simpleString()}"
            for field in self.schema
        )
        clauses = [f"(\n{columns}\n)", "USING parquet"]
        if self.partition_by:
            clauses.append(f"PARTITIONED BY ({self.partition_by})")
        if self.buckets:
            clauses.append(
                "CLUSTERED BY ({0}) SORTED BY ({0}) INTO {1} BUCKETS".format(
                    *self.buckets
                )
            )
        return "\n".join(clauses)

    @property
    def _entry(self) -> str:
        """Catalog table name, unique per layout because joining with a stale bucket count would drop rows."""
        return f"{self.name}_{_short_hash(self._layout)}"

    def _statements(self, table_name: str, location: str) -> list[str]:
        return [
            f"CREATE TABLE IF NOT EXISTS {table_name} {self._layout}\nLOCATION '{location}/{self.name}'",
            (
                f"REPAIR TABLE {table_name} SYNC PARTITIONS"
                if self.partition_by
                else f"REFRESH TABLE {table_name}"
            ),
        ]


def get_or_create_database(spark: SparkSession, folder: str) -> str:
    """Return the database name for the tables in ``folder``, creating the database if needed."""
    database = f"spark_catalog.mart_{_short_hash(files.qualify_path(spark, folder))}"
    execute_ddl(spark, f"CREATE DATABASE IF NOT EXISTS {database}")
    return database


def get_sql_location(spark: SparkSession, folder: str) -> str:
    """Qualify and escape ``folder`` for a SQL literal. A relative path would resolve to the warehouse directory."""
    return files.qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")


def execute_ddl(spark: SparkSession, statement: str) -> None:
    """Execute DDL. All but REPAIR and REFRESH take a lock so threads cannot race to create the same object."""
    if statement.startswith(("REPAIR", "REFRESH")):
        spark.sql(statement)
    else:
        with _DDL_LOCK:
            spark.sql(statement)


def save_bucketed(
    spark: SparkSession,
    writer: DataFrameWriter,
    buckets: BucketSpec,
    path: str,
    folder: str,
) -> None:
    """Write bucketed files to a new ``path`` via a staging table, since Spark only buckets catalog tables."""
    staging_table = (
        f"{get_or_create_database(spark, folder)}.incoming_{uuid.uuid4().hex}"
    )
    bucketed_writer = writer.bucketBy(buckets.count, buckets.key).sortBy(buckets.key)
    bucketed_writer.saveAsTable(staging_table, path=files.qualify_path(spark, path))
    spark.sql(f"DROP TABLE {staging_table}")


def _short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]
