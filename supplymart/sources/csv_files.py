"""Read and write source tables in a lossless CSV dialect."""

from pyspark.sql import DataFrame, SparkSession

from supplymart.sources import files
from supplymart.sources.schemas import SOURCE_SCHEMAS, SourceError, get_declared_columns

# RFC 4180 quoting. Null is an empty field and an empty string is "". Multiline fields make files
# non-splittable, so keep large tables in multiple part files, as Spark writes them.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
# The reader replaces an empty field with nullValue and then converts that to null. The default nullValue ("")
# would also turn quoted empty strings into null, so use a sentinel of two Unicode noncharacters.
_STRICT_READ_OPTIONS = {
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "nullValue": "\ufffe\uffff",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder of CSV files with headers."""
    df.write.options(**CSV_DIALECT).csv(path)


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a source table's CSV file or folder with its declared schema.

    The path and the first file's header are validated eagerly. A header mismatch in another file, or a
    value that cannot be parsed as its type, fails the job that reads it.
    """
    files.require_path(spark, path)
    header = spark.read.options(**CSV_DIALECT).csv(path).columns
    if header != get_declared_columns(table):
        raise SourceError(
            f"The header in {path} is {header}, but {table} has {get_declared_columns(table)}"
        )
    return (
        spark.read.options(**CSV_DIALECT, **_STRICT_READ_OPTIONS)
        .schema(SOURCE_SCHEMAS[table])
        .csv(path)
    )
