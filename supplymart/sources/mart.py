"""The data mart: a folder of stored tables written by the jobs and read by the metric views."""

import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from supplymart.concurrency import map_concurrently
from supplymart.sources import catalog, files
from supplymart.sources.key_ranges import RANGE_COLUMN
from supplymart.sources.schemas import SourceError
from supplymart.sources.stored import DDL_FILE, StoredTable
from supplymart.workspace import new_output_path

Tables = dict[str, DataFrame]

# These tables are partitioned so that period reports and updates touch only the relevant partitions.
PARTITION_COLUMNS = {
    "fact_orders_clean": "order_month",
    "fact_order_lines_clean": "order_month",
    "fact_order_lines_priced": "order_month",
    "fact_deliveries_clean": "order_month",
    "fact_inventory_clean": "snapshot_month",
    "current_invoices": RANGE_COLUMN,
    "current_listings": RANGE_COLUMN,
    "competitor_price_gap_history": "month",
    "monthly_fill_rate": "month",
    "daily_fill_rate": "month",
    "invoice_versions": "month",
    "cold_chain_alerts": "batch",
    "route_weeks": "month",
    "unserved_orders": "month",
    "price_moves": "month",
}


class Mart:
    """The tables under ``path``, which defaults to a new folder in the cluster's shared storage.

    With a ``run_id``, tables already overwritten by that run are skipped, so an interrupted run can
    resume.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, run_id: str | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_output_path(spark, "mart")
        self.run_id = run_id
        self._tables: dict[str, StoredTable] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()

    def __contains__(self, name: str) -> bool:
        return self.table(name).exists()

    def table(self, name: str) -> StoredTable:
        return self._tables.setdefault(
            name,
            StoredTable(self.spark, f"{self.path}/{name}", PARTITION_COLUMNS.get(name)),
        )

    def require(self, names: Collection[str]) -> None:
        """Raise a ``SourceError`` listing any of the given tables that do not exist."""
        missing = [name for name in names if name not in self]
        if missing:
            raise SourceError(
                f"The mart in {self.path} lacks {', '.join(missing)}; run the job that builds them first"
            )

    def read(self, names: Collection[str]) -> Tables:
        self.require(names)
        return dict(zip(names, map_concurrently(self.spark, self.__getitem__, names)))

    def read_all(self) -> Tables:
        """Read all stored tables. Raise ``SourceError`` if the mart has no table folders."""
        names = [
            folder.rpartition("/")[2]
            for folder in files.glob_paths(self.spark, f"{self.path}/[a-z]*")
        ]
        if not names:
            raise SourceError(f"There is no mart in {self.path}")
        return self.read([name for name in names if name in self])

    def store(
        self, name: str, df: DataFrame, metrics: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Overwrite a table and read it back. The values of ``metrics`` are exposed as the table's ``figures``."""
        self.table(name).replace(df, self.run_id, measures=metrics)
        return self[name]

    def store_all(self, tables: Mapping[str, DataFrame]) -> Tables:
        """Overwrite multiple tables concurrently and read them back."""
        return dict(
            zip(
                tables,
                map_concurrently(
                    self.spark, lambda name: self.store(name, tables[name]), tables
                ),
            )
        )

    def store_views(self, name: str, script: str) -> None:
        """Save view definitions to ``_views/NAME.sql``, archiving any previous version under ``_replaced``."""
        path = f"{self.path}/_views/{name}.sql"
        if files.exists(self.spark, path):
            if files.read_text(self.spark, path) == script:
                return
            files.rename(
                self.spark,
                path,
                f"{self.path}/_replaced/_views/{uuid.uuid4().hex}/{name}.sql",
            )
        files.create_text(self.spark, path, script)

    def sql_session(self) -> SparkSession:
        """Return a new session initialized only from the mart's stored DDL, which any SQL client could run.

        It reflects the current state of the tables and modifies no mart files. Open a new session after a build.
        """
        ddl_paths = files.glob_paths(self.spark, f"{self.path}/[a-z]*/{DDL_FILE}")
        if not ddl_paths:
            raise SourceError(f"There is no mart in {self.path}")
        session = self.spark.newSession()
        session.conf.set(
            catalog.FOLDER_VARIABLE, catalog.get_sql_location(session, self.path)
        )
        session.sql(f"USE {catalog.get_or_create_database(session, self.path)}")

        def run_script(sql_path: str) -> None:
            for statement in filter(
                None,
                files.read_text(session, sql_path).split(catalog.STATEMENT_TERMINATOR),
            ):
                catalog.execute_ddl(session, statement)

        map_concurrently(session, run_script, ddl_paths)
        for sql_path in files.glob_paths(session, f"{self.path}/_views/*.sql"):
            run_script(sql_path)
        return session
