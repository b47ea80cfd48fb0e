"""Batch and streaming reads from a folder of Parquet source tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from supplymart.concurrency import map_concurrently
from supplymart.sources import files
from supplymart.sources.schemas import SOURCE_SCHEMAS, SourceError, get_declared_columns


class SourceFolder:
    """Reads tables with their declared schemas: ``SourceFolder(spark, path)["outlets"]``.

    Each table is read from ``NAME.parquet`` (a file or folder), falling back to the table stored by a CSV load.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(SOURCE_SCHEMAS[table]).parquet(
            f"{self.path}/{self._entry(table)}"
        )

    def stream(self, table: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame that processes each new file of the table once."""
        # By default the file source skips files more than a week older than the latest one it has seen.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # The file source rejects a path to a single file, but accepts a glob that matches one.
        return reader.schema(SOURCE_SCHEMAS[table]).parquet(
            f"{self.path}/{{{self._entry(table)}}}"
        )

    def require(self, tables: Iterable[str]) -> None:
        """Raise ``SourceError`` if a table or declared column is missing. Spark would read that column as null."""
        errors = [
            error
            for error in map_concurrently(self.spark, self._problem, tables)
            if error
        ]
        if errors:
            raise SourceError(f"In {self.path}: " + "; ".join(errors))

    def _problem(self, table: str) -> str | None:
        try:
            actual_columns = self.spark.read.parquet(
                f"{self.path}/{self._entry(table)}"
            ).columns
        except SourceError:
            return f"table {table} is missing"
        missing_columns = [
            column
            for column in get_declared_columns(table)
            if column not in actual_columns
        ]
        return (
            f"table {table} lacks {', '.join(missing_columns)}"
            if missing_columns
            else None
        )

    def _entry(self, table: str) -> str:
        """Return the name of the table's file or folder."""
        for name in (f"{table}.parquet", table):
            if files.exists(self.spark, f"{self.path}/{name}"):
                return name
        raise SourceError(f"In {self.path}: table {table} is missing")
