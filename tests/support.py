"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from supplymart import crosscheck
from supplymart.sources.schemas import SOURCE_SCHEMAS


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with a source schema, filling omitted columns with null. Requires an active SparkSession."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SOURCE_SCHEMAS[table_name]))
    )


def source(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SOURCE_SCHEMAS[table_name]
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def rows(columns: str, *values: tuple, **constants) -> list[dict]:
    return [
        {**constants, **dict(zip(columns.split(), row, strict=True))} for row in values
    ]


def make_source_folder(path, **tables) -> str:
    """Write the given tables to a source directory, creating all other source tables as empty."""
    for table_name in SOURCE_SCHEMAS:
        land_file(
            path,
            table_name,
            "all",
            make_arrow_table(table_name, tables.get(table_name, [])),
        )
    return str(path)


def copy_sources(source_dir: str, target_dir: Path, skip: Iterable[str] = ()) -> str:
    """Copy each source table into a directory of part files so that tests can append to it."""
    for table_name in SOURCE_SCHEMAS.keys() - set(skip):
        land_file(
            target_dir,
            table_name,
            "part-0",
            pq.read_table(f"{source_dir}/{table_name}.parquet"),
        )
    return str(target_dir)


def land_file(
    folder: Path | str, table_name: str, part_name: str, table: pa.Table
) -> None:
    """Atomically add a Parquet file to a table so that a running stream never reads a partial file."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f".{part_name}")
    (table_dir / f".{part_name}").rename(table_dir / f"{part_name}.parquet")


def get_file_mtimes(folder: Path | str, pattern: str = "*") -> set[tuple[Path, int]]:
    """Return the path and modification time of every matching file under ``folder``."""
    return {
        (path, path.stat().st_mtime_ns)
        for path in Path(folder).rglob(pattern)
        if path.is_file()
    }


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)


def evaluate_on_texts(
    spark: SparkSession, texts: Iterable[str | None], expression
) -> list:
    """Evaluate ``expression(column)`` on each text and return the results in input order."""
    indexed_df = make_df(spark, "n int, text string", enumerate(texts))
    return [
        row.value
        for row in sorted(
            indexed_df.select("n", expression("text").alias("value")).collect()
        )
    ]


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a query in DuckDB with the source tables registered as views, and return its column names and rows."""
    connection = duckdb.connect()
    for table_name in SOURCE_SCHEMAS:
        path = Path(data_dir) / f"{table_name}.parquet"
        if path.exists():
            connection.sql(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""
    actual_rows = collect_tuples(actual_df)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_equal(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual_df: DataFrame, job, data_dir: str) -> None:
    columns, expected = run_sql(crosscheck.get_report_sql(job), data_dir)
    assert actual_df.columns == columns
    assert_rows_equal(actual_df, expected)


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_operator_metrics(df: DataFrame, metric: str) -> list[tuple[str, int]]:
    """Run the query and return (description, value) for each operator in the final plan that reports ``metric``."""
    df.collect()
    operator_metrics = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(n) for n in range(node.children().size())]
            if node.metrics().contains(metric):
                operator_metrics.append(
                    (node.toString(), node.metrics().apply(metric).value())
                )
    return operator_metrics


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]):
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (0, 0) if v is None else (1, round(v, 6) if isinstance(v, float) else v)
        for v in row
    )
