"""Billing pages landed as JSON lines, one page per line, in folders named ``fetch_month=2026-03``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from supplymart.sources import files


def read_page_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw line as ``body``, with its ``fetch_month``.

    Lines are read as text so that malformed records can be preserved verbatim.
    """
    files.require_path(spark, folder)
    month = regexp_extract("_metadata.file_path", "/fetch_month=([^/]+)/[^/]+$", 1)
    return spark.read.text(folder).select(
        month.alias("fetch_month"), col("value").alias("body")
    )
