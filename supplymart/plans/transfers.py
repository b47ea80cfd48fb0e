"""Jobs that ingest files into tables and export stored data as flat files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from supplymart.concurrency import map_concurrently
from supplymart.functions.numbers import sum_or_zero
from supplymart.functions.times import format_month
from supplymart.operators import billing, cleaning
from supplymart.operators.levels import union_all
from supplymart.operators.presentation import flatten_for_export
from supplymart.sources.csv_files import CSV_DIALECT, read_csv
from supplymart.sources.folder import SourceFolder
from supplymart.sources.invoice_files import read_page_lines
from supplymart.sources.mart import Mart
from supplymart.sources.page_files import read_page_files
from supplymart.sources.schemas import OPERATIONAL_TABLES
from supplymart.sources.stored import StoredTable
from supplymart.workspace import checkpoint, new_output_path


def load_csv_sources(
    spark: SparkSession,
    csv_dir: str,
    mart_dir: str | None = None,
    tables: Sequence[str] = OPERATIONAL_TABLES,
) -> DataFrame:
    """Load each ``csv_dir/NAME.csv`` into a typed table, after validating that all exist with the expected header.

    Returns control totals for reconciliation with the source: counts of rows, null cells and string characters.
    """
    typed_dfs = map_concurrently(
        spark, lambda name: read_csv(spark, f"{csv_dir}/{name}.csv", name), tables
    )
    stored_tables = Mart(spark, mart_dir).store_all(dict(zip(tables, typed_dfs)))
    return union_all(
        _compute_control_totals(name, df) for name, df in stored_tables.items()
    )


def load_page_folder(
    spark: SparkSession, pages_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Ingest crawled pages saved as ``CITY/FETCH_ID.html``, and return each page's length and SHA-256."""
    pages_df = Mart(spark, mart_dir).store(
        "saved_pages", read_page_files(spark, pages_dir)
    )
    return pages_df.selectExpr(
        "fetch_id",
        "city",
        "bigint(length(html)) AS html_chars",
        "sha2(html, 256) AS html_sha256",
    )


def load_invoice_files(
    spark: SparkSession, pages_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Ingest invoices from billing pages landed as JSON Lines, quarantining malformed pages unmodified.

    Returns, per fetch month, the counts of pages read, pages quarantined and invoices stored, and the total in paise.
    """
    parsed_df = billing.parse_invoice_pages(read_page_lines(spark, pages_dir))
    pages_df = checkpoint(
        parsed_df.drop("fields").withColumn("body", expr("IF(readable, NULL, body)"))
    )
    tables = {
        "landed_invoices": billing.explode_invoice_records(pages_df, "fetch_month"),
        "quarantined_invoice_pages": pages_df.filter("NOT readable").select(
            "fetch_month", "body"
        ),
    }
    invoices_df, quarantined_df = Mart(spark, mart_dir).store_all(tables).values()
    metric_dfs = [
        pages_df.selectExpr("fetch_month", "1 AS page_count"),
        quarantined_df.selectExpr("fetch_month", "1 AS unreadable_pages"),
        invoices_df.selectExpr(
            "fetch_month", "1 AS invoice_count", "amount AS amount_paise"
        ),
    ]
    metric_columns = ("page_count", "unreadable_pages", "invoice_count", "amount_paise")
    return (
        union_all(metric_dfs)
        .groupBy("fetch_month")
        .agg(*(sum_or_zero(name).alias(name) for name in metric_columns))
    )


def flat_mart_export(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export all deliveries as CSV, partitioned by planned month with timestamps as strings, and read them back.

    Partitions are written directly under ``export_dir`` and replace all those of an earlier export, which are moved
    to a sibling ``_replaced`` directory.
    """
    deliveries_df = cleaning.parse_delivery_times(
        SourceFolder(spark, data_dir)["deliveries"]
    ).select(
        "delivery_id",
        "order_id",
        "fuel_cost_inr",
        "planned_arrival_parsed",
        "actual_arrival_parsed",
        "recorded_at",
        coalesce(format_month("planned_arrival_parsed"), lit("unknown")).alias(
            "export_month"
        ),
    )
    export_path = (export_dir or new_output_path(spark, "delivery-export")).rstrip("/")
    export_table = StoredTable(spark, export_path, "export_month", "csv", CSV_DIALECT)
    export_table.finish_stopped_write()
    export_table.replace_partitions(
        flatten_for_export(deliveries_df), export_table.partitions()
    )
    return export_table.read()


def _compute_control_totals(table_name: str, df: DataFrame) -> DataFrame:
    null_count_expr = " + ".join(
        f"count(*) - count(`{column}`)" for column in df.columns
    )
    char_count_exprs = [
        f"coalesce(sum(length(`{column}`)), 0)"
        for column, dtype in df.dtypes
        if dtype == "string"
    ]
    return df.select(
        lit(table_name).alias("table_name"),
        expr("count(*) AS row_count"),
        expr(f"{null_count_expr} AS null_cells"),
        expr(f"{' + '.join(['0L', *char_count_exprs])} AS text_chars"),
    )
