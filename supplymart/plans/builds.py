"""The four jobs that build the mart, and the full refresh that runs them in order.

Each job validates its inputs before writing, overwrites its own tables, and logs audit findings
without failing on them. All are safe to rerun after an interruption. Without ``mart_dir`` a job writes to a
new directory under ``spark.checkpoint.dir``.
"""

import logging
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from supplymart.concurrency import map_concurrently, run_concurrently
from supplymart.functions.times import with_month
from supplymart.operators import (
    audits,
    billing,
    cards,
    cleaning,
    matching,
    price_gaps,
    price_history,
)
from supplymart.operators.levels import union_all
from supplymart.operators.orders import with_order_date
from supplymart.periods import AS_OF, history
from supplymart.plans import views
from supplymart.plans.inputs import Inputs
from supplymart.session import freeing_shuffles
from supplymart.sources.catalog import BucketSpec
from supplymart.sources.mart import Mart, Tables
from supplymart.sources.schemas import OPERATIONAL_TABLES
from supplymart.sources.stored import ROW_COUNT
from supplymart.workspace import checkpoint

log = logging.getLogger(__name__)

PRICED_TABLE = "fact_order_lines_priced"
INVOICES_TABLE = "fact_freight_invoices"
# Maps each cleaned core table to the derived column whose non-null count shows how many rows were usable.
CLEANED_TABLES = {
    PRICED_TABLE: "price_history_id",
    "fact_order_lines_clean": "ordered_eaches",
    "fact_orders_clean": "created_at_parsed",
    "fact_deliveries_clean": "actual_arrival_parsed",
    "fact_returns_clean": "return_qty_abs",
    "dim_outlets": "city_clean",
}
COPIED_TABLES = ("order_lines", "products", "warehouses", "regions")
# These are bucketed identically on order_id, so reports can join and aggregate them by order without a shuffle.
ORDER_FACTS = (views.LINES, views.ORDERS, views.DELIVERIES, "fact_returns_clean")
MAX_BUCKETS = 2**16
# Recorded while writing the orders, because pricing the lines needs only the orders' date range.
ORDER_DATE_RANGE_METRICS = {
    "first_day": "unix_date(min(order_date))",
    "last_day": "unix_date(max(order_date))",
}
# Maps each core table required by the freight view to its source table.
FREIGHT_PREREQUISITES = {
    "warehouses": "warehouses",
    "fact_deliveries_clean": "deliveries",
    "fact_order_lines_clean": "order_lines",
}
LISTINGS_TABLE = "raw_competitor_listings"
BENCHMARK_CITY = "mumbai"
TOP_PRODUCTS = 20
TOP_PRODUCTS_TABLE = f"top{TOP_PRODUCTS}_skus_price_position_{BENCHMARK_CITY}"
MATCHES_TABLE = "competitor_listings_matched_all"
GAPS_TABLE = "competitor_price_gap"
# Metrics recorded while writing each price table.
PRICE_METRICS = {
    MATCHES_TABLE: {"listings": "count(*)"},
    GAPS_TABLE: {
        "matched_listings": "count(*)",
        "mrp_mismatches": "count_if(mrp_mismatch_flag)",
    },
    TOP_PRODUCTS_TABLE: {
        "top_products": "count(*)",
        "unpriced_top_products": f"count_if(lowest_observed_price_{BENCHMARK_CITY}_inr IS NULL)",
    },
}


class RefreshError(RuntimeError):
    """Raised when a refresh step fails. Subsequent steps are not run."""


def core_mart_build(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Clean, price and write the operational tables, and publish the six core views.

    Returns each table's written row count and the non-null count of its derived column. By default the
    bucket count of the facts is roughly the number of input partitions of the order lines.
    """
    mart = Mart(spark, mart_dir)
    table_metrics = {
        name: mart.table(name).figures()
        for name in build_core(Inputs(spark, data_dir), mart, n_buckets)
    }
    counts = {
        "table_name": list(table_metrics),
        "row_count": [metrics["rows"] for metrics in table_metrics.values()],
        "derived_count": [metrics.get("derived") for metrics in table_metrics.values()],
    }
    return spark.createDataFrame(pa.table(counts))


def freight_mart_build(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Write the landed invoices and carriers, and return billed freight per delivered unit by warehouse.

    If ``mart_dir`` is given, it must already contain the core tables. Otherwise they are derived from the sources.
    """
    inputs = Inputs(spark, data_dir)
    mart = Mart(spark, mart_dir)
    if mart_dir:
        core_tables = mart.read(FREIGHT_PREREQUISITES)
    else:
        inputs.require(FREIGHT_PREREQUISITES.values())
        core_tables = dict(
            zip(
                FREIGHT_PREREQUISITES,
                (inputs["warehouses"], inputs.deliveries, inputs.lines),
            )
        )
    return _publish_billed_freight(core_tables | build_freight(inputs, mart, as_of))


def listing_mart_build(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Write and return the competitor listings from all landed pages allowed by robots.txt rules."""
    return build_listings(Inputs(spark, data_dir), Mart(spark, mart_dir))[
        LISTINGS_TABLE
    ]


def price_gap_mart_build(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Match and write the observed listings, and return the top products compared with Mumbai's lowest prices."""
    inputs = Inputs(spark, data_dir)
    mart = Mart(spark, mart_dir)
    inputs.require(["competitor_listings", "products", "order_lines"])
    return build_price_gaps(
        inputs.listings, inputs.products, inputs["order_lines"], mart
    )[TOP_PRODUCTS_TABLE]


def full_refresh_run(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    core_only: bool = False,
    run_id: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build the core, freight, listing and price tables into one mart, and return each table's row count.

    Later steps read the output of earlier ones, and the first failure raises ``RefreshError``. A rerun rebuilds
    everything unless given the ``run_id`` of the interrupted run, in which case it builds only the unfinished tables.
    """
    inputs = Inputs(spark, data_dir)
    mart = Mart(spark, mart_dir, run_id)
    stored: Tables = {}

    def run_freight_step() -> Tables:
        written = build_freight(inputs, mart, as_of)
        _publish_billed_freight(stored | written)
        return written

    steps = [
        ("core", lambda: build_core(inputs, mart)),
        ("freight", run_freight_step),
        ("listings", lambda: build_listings(inputs, mart)),
        (
            "prices",
            lambda: build_price_gaps(
                stored[LISTINGS_TABLE], stored["products"], stored["order_lines"], mart
            ),
        ),
    ]
    row_counts = []
    for step_no, (step_name, run_step) in enumerate(
        steps[:1] if core_only else steps, 1
    ):
        log.info("Step %d: %s", step_no, step_name)
        try:
            written = run_step()
        except Exception as error:
            raise RefreshError(
                f"Refresh stopped at step {step_no} ({step_name})"
            ) from error
        stored |= written
        row_counts.append(_get_written_row_counts(mart, written, step_no))
    return union_all(row_counts)


def clean_core_tables(inputs: Inputs) -> Tables:
    """Compute the core tables that need only row-level cleaning from the sources."""
    return {
        views.LINES: inputs.lines,
        views.ORDERS: cleaning.parse_order_times(inputs.orders),
        views.DELIVERIES: cleaning.parse_delivery_times(inputs.deliveries),
        "fact_returns_clean": inputs.returns,
        "dim_outlets": inputs.outlets,
    }


def build_core(inputs: Inputs, mart: Mart, n_buckets: int | None = None) -> Tables:
    """Write the cleaned and copied tables, log the core data quality checks and publish the core views.

    Lines are joined to orders once and priced from the stored result. Check metrics are recorded during the writes.
    """
    inputs.require(OPERATIONAL_TABLES)
    tables = clean_core_tables(inputs) | {name: inputs[name] for name in COPIED_TABLES}
    orders = inputs.orders
    n_splits = tables["order_lines"].rdd.getNumPartitions()
    order_buckets = BucketSpec(
        "order_id",
        n_buckets or min(1 << max(n_splits - 1, 1).bit_length(), MAX_BUCKETS),
    )

    def write_table(name: str) -> DataFrame:
        df = tables[name]
        metrics = {"rows": "count(*)", **audits.build_check_metrics(name)}
        if name in CLEANED_TABLES:
            metrics["derived"] = f"count({CLEANED_TABLES[name]})"
        if name == views.ORDERS:
            metrics |= ORDER_DATE_RANGE_METRICS
        if name in (views.LINES, views.DELIVERIES):
            df = with_month(with_order_date(df, orders), "ordered_on", "order_month")
            metrics["with_order"] = "count_if(has_order)"
        elif name in (views.ORDERS, PRICED_TABLE):
            df = with_month(df, "order_date", "order_month")
        bucket_spec = order_buckets if name in ORDER_FACTS else None
        mart.table(name).replace(
            df, mart.run_id, bucket_spec, metrics, rebalance=name != PRICED_TABLE
        )
        return mart[name]

    # The lines have by far the largest shuffle, so clean up their shuffle files before writing the other facts.
    with freeing_shuffles(mart.spark):
        stored = {views.LINES: write_table(views.LINES)}
        remaining = [name for name in tables if name not in stored]
        stored.update(
            zip(remaining, map_concurrently(mart.spark, write_table, remaining))
        )
    dated_lines = (
        stored[views.LINES]
        .filter("has_order")
        .withColumnRenamed("ordered_on", "order_date")
    )
    tables[PRICED_TABLE] = price_history.price_dated_lines(
        dated_lines, _get_order_date_range(mart), inputs["product_price_history"]
    )
    priced_lines, *_ = run_concurrently(
        mart.spark,
        lambda: write_table(PRICED_TABLE),
        lambda: views.register_views(stored, views.CORE_VIEWS),
        lambda: views.store_view_definitions(mart),
    )
    for check in run_recorded_checks(mart).collect():
        level = logging.INFO if check.passed else logging.WARNING
        log.log(
            level,
            "%s: %d of %d rows (%.2f%%)",
            check.check_name,
            check.affected,
            check.total,
            check.affected_pct,
        )
    return stored | {PRICED_TABLE: priced_lines}


def run_recorded_checks(mart: Mart) -> DataFrame:
    """Run the core checks using the metrics recorded at write time, without scanning any fact table."""
    mart.require(CLEANED_TABLES)
    table_metrics = {name: mart.table(name).figures() for name in CLEANED_TABLES}
    priced_count = table_metrics[PRICED_TABLE]["rows"]
    line_count = table_metrics[views.LINES]["with_order"]
    metrics = {
        name: count
        for counts in table_metrics.values()
        for name, count in counts.items()
    }
    surplus_metrics = {
        "price_window_surplus": priced_count - line_count,
        "price_window_surplus_total": priced_count,
    }
    return audits.run_checks_from_metrics(
        mart.spark, metrics | surplus_metrics, mart["dim_outlets"]
    )


def build_freight(inputs: Inputs, mart: Mart, as_of: date) -> Tables:
    """Write the invoices in the reporting window and, if any were landed, the carriers."""
    inputs.require(["carrier_responses"])
    responses = inputs["carrier_responses"]
    invoices, carriers = run_concurrently(
        mart.spark,
        lambda: mart.store(
            INVOICES_TABLE,
            billing.build_invoice_fact(responses, history(as_of)),
            ROW_COUNT,
        ),
        lambda: _write_carriers(responses, mart),
    )
    views.store_view_definitions(mart)
    return {INVOICES_TABLE: invoices, **carriers}


def build_listings(inputs: Inputs, mart: Mart) -> Tables:
    """Write the listings extracted from the landed pages, log parse failures and save a sample of them."""
    inputs.require(["site_pages"])
    pages = inputs["site_pages"]
    listings = mart.store(LISTINGS_TABLE, cards.extract_listings(pages), ROW_COUNT)
    run_concurrently(
        mart.spark,
        lambda: mart.store(
            "failed_card_sample", cards.sample_parse_failures(listings, pages)
        ),
        lambda: _log_parse_failures(listings),
    )
    return {LISTINGS_TABLE: listings}


def build_price_gaps(
    listings: DataFrame, products: DataFrame, lines: DataFrame, mart: Mart
) -> Tables:
    """Write the listing matches, price gaps and top products' price positions, and log the match metrics."""

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return mart.store(name, df, ROW_COUNT | PRICE_METRICS[name])

    matches = write_table(MATCHES_TABLE, matching.match_listings(listings, products))
    stored_gaps, _ = run_concurrently(
        mart.spark,
        lambda: write_table(GAPS_TABLE, price_gaps.price_gaps(matches, products)),
        lambda: _log_unmatched(matches),
    )
    price_position = price_gaps.top_product_price_position(
        stored_gaps, lines, products, BENCHMARK_CITY, TOP_PRODUCTS
    )
    stored_position = write_table(TOP_PRODUCTS_TABLE, price_position)
    _log_price_metrics(get_recorded_price_metrics(mart))
    return {
        MATCHES_TABLE: matches,
        GAPS_TABLE: stored_gaps,
        TOP_PRODUCTS_TABLE: stored_position,
    }


def get_recorded_price_metrics(mart: Mart) -> dict[str, int]:
    """Return the ``PRICE_METRICS`` recorded at write time, without scanning any table."""
    metrics = {
        name: count
        for table in PRICE_METRICS
        for name, count in mart.table(table).figures().items()
    }
    return {name: count for name, count in metrics.items() if name not in ROW_COUNT}


def _get_order_date_range(mart: Mart) -> DataFrame:
    """Return the min and max ``order_date`` from ``ORDER_DATE_RANGE_METRICS`` if recorded, otherwise all orders."""
    metrics = mart.table(views.ORDERS).figures()
    if not metrics.keys() >= ORDER_DATE_RANGE_METRICS.keys():
        return mart[views.ORDERS]
    date_bounds = pa.array(
        [metrics[name] for name in ORDER_DATE_RANGE_METRICS], pa.date32()
    )
    return mart.spark.createDataFrame(pa.table({"order_date": date_bounds}))


def _get_written_row_counts(mart: Mart, written: Tables, step_no: int) -> DataFrame:
    """Return the row count recorded at write time for each of a step's tables."""
    counts = [
        {
            "table_name": name,
            "step_no": step_no,
            "row_count": mart.table(name).row_count(),
        }
        for name in written
    ]
    return mart.spark.createDataFrame(
        pa.Table.from_pylist(counts), "table_name string, step_no int, row_count bigint"
    )


def _write_carriers(responses: DataFrame, mart: Mart) -> Tables:
    carriers = checkpoint(billing.carriers(responses))
    if not carriers.isEmpty():
        return {"dim_carriers": mart.store("dim_carriers", carriers, ROW_COUNT)}
    log.warning("No carriers were landed; dim_carriers is left as it was")
    return {"dim_carriers": mart["dim_carriers"]} if "dim_carriers" in mart else {}


def _log_parse_failures(listings: DataFrame) -> None:
    for row in cards.audit_parse_failures(listings).filter("NOT passed").collect():
        label = (
            "All listings"
            if row.breakdown == "all"
            else f"Listings with {row.breakdown} {row.value}"
        )
        log.warning(
            "%s: of %d, %d have no price and %d no title",
            label,
            row.listings,
            row.no_price,
            row.no_title,
        )


def _log_unmatched(matches: DataFrame) -> None:
    for reason, listing_count in (
        matches.filter("matched_product_id IS NULL")
        .groupBy("match_reason")
        .count()
        .collect()
    ):
        log.info("%d listings are unmatched: %s", listing_count, reason)


def _log_price_metrics(metrics: dict[str, int]) -> None:
    n_matched = metrics["matched_listings"]
    n_listings = metrics["listings"]
    log.info(
        "Matched %d of %d listings (%.1f%%)",
        n_matched,
        n_listings,
        100 * n_matched / max(n_listings, 1),
    )
    level = logging.WARNING if metrics["mrp_mismatches"] else logging.INFO
    log.log(
        level,
        "%(mrp_mismatches)d of %(matched_listings)d matches fail the retail-price check",
        metrics,
    )
    n_unpriced = metrics["unpriced_top_products"]
    n_top_products = metrics["top_products"]
    log.info(
        "%d of the %d best sellers have no trusted price in %s",
        n_unpriced,
        n_top_products,
        BENCHMARK_CITY,
    )


def _publish_billed_freight(tables: Tables) -> DataFrame:
    billed_freight = checkpoint(
        views.register_views(tables, [views.BILLED_FREIGHT_VIEW])[
            views.BILLED_FREIGHT_VIEW
        ]
    )
    missing_cost = (
        billed_freight.filter("freight_cost_per_delivered_each_inr IS NULL")
        .select("warehouse_code")
        .collect()
    )
    if missing_cost:
        log.warning(
            "No billed cost per each for %s",
            ", ".join(sorted(row.warehouse_code for row in missing_cost)),
        )
    return billed_freight
