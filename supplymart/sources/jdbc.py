"""Read source tables from the operational database over JDBC."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from supplymart.sources.schemas import SOURCE_SCHEMAS, get_declared_columns


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    connections: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read an operational table in ``connections`` partitions by ID range and cast it to its declared schema.

    The JDBC driver must be on the classpath, and every executor must be able to reach ``url``.
    """
    id_column = get_declared_columns(table)[0]
    options = dict(properties or {})
    bounds_query = f"(SELECT MIN({id_column}) AS lowest, MAX({id_column}) AS highest FROM {table}) bounds"
    min_id, max_id = spark.read.jdbc(url, bounds_query, properties=options).first()
    df = spark.read.jdbc(
        url,
        table,
        id_column,
        min_id or 0,
        (max_id or 0) + 1,
        connections,
        properties=options,
    )
    return df.select(
        [
            col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(SOURCE_SCHEMAS[table])
        ]
    )
