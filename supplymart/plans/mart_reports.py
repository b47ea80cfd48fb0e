"""Formatted, read-only reports served from a stored mart."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, inline, lit, struct, when

from supplymart.concurrency import map_concurrently, run_concurrently
from supplymart.operators import returns, scorecards, timeliness
from supplymart.operators.levels import union_all
from supplymart.operators.orders import one_line_per_order
from supplymart.operators.presentation import (
    ExactRatio,
    unpivot_to_cells,
    format_report,
)
from supplymart.operators.ranking import rank_small_table
from supplymart.operators.scorecards import PageSpec
from supplymart.periods import AS_OF, Period, last_complete_month, last_complete_quarter
from supplymart.plans import builds, views
from supplymart.plans.inputs import Inputs
from supplymart.sources.mart import Mart, Tables
from supplymart.workspace import checkpoint

log = logging.getLogger(__name__)

# Label, decimal places and unit for each network KPI on the front page.
NETWORK_KPI_FORMATS = {
    "otif_rate": ("OTIF (60-min grace)", 1, "%"),
    "fill_rate_eaches": ("Fill Rate (eaches)", 1, "%"),
    "excursions_per_100_chilled": ("Cold Chain Excursions", 1, " / 100"),
    "pct_routes_late": ("Routes >2hr Late (>10% of deliveries)", 0, "%"),
}
OUTLET_LABELS = {
    "outlet_code": "Outlet Code",
    "outlet_name": "Outlet",
    "city": "City",
    "fill_rate_pct": "Fill Rate %",
    "ordered_eaches": "Ordered (eaches)",
}
FRONT_PAGE_TABLES = (
    views.LINES,
    views.ORDERS,
    "dim_outlets",
    views.DELIVERIES,
    "regions",
    "products",
)
WORST_ROUTES = 20
# The views expose these as doubles. Recompute them from integers to avoid floating-point errors when rounding ties.
EXACT_RATIOS = {
    "otif_rate_60min_grace": ExactRatio(
        "100 * otif_count_60min_grace", "total_deliveries", 1
    ),
    "otif_rate_strict": ExactRatio(
        "100 * bigint(round(otif_rate_strict * total_deliveries))",
        "total_deliveries",
        1,
    ),
    "pct_late_over_2hr": ExactRatio("100 * late_over_2hr_count", "total_deliveries", 1),
    "excursions_per_100": ExactRatio("100 * excursion_count", "total_deliveries", 2),
    "freight_cost_per_delivered_each_inr": ExactRatio(
        "total_freight_cost_inr", "total_delivered_eaches", 2
    ),
    "fuel_cost_per_each_inr": ExactRatio(
        "total_fuel_cost_inr", "total_delivered_eaches", 2
    ),
    "price_gap_pct": ExactRatio("100 * price_gap_inr", "mrp_inr", 1),
}
# Columns not listed here get a heading derived from the column name.
HEADINGS = {
    "otif_count_60min_grace": "OTIF within an hour",
    "otif_rate_60min_grace": "OTIF % within an hour",
    "otif_rate_strict": "OTIF % to the minute",
    "late_over_2hr_count": "Over two hours late",
    "pct_late_over_2hr": "Late %",
    "over_bar": "Chronically late",
    "abc_class": "ABC class",
    "sku_code": "SKU",
    "mrp_inr": "Our MRP (Rs)",
    "price_gap_pct": "Price gap %",
}


def front_page_report(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Build the front page for last month, last quarter and all history, from ``mart_dir`` or a newly built mart."""
    mart = Mart(spark, mart_dir)
    if not mart_dir:
        builds.build_core(Inputs(spark, data_dir), mart)
    pages = {
        "last_month": PageSpec(last_complete_month(as_of), 5),
        "quarter": PageSpec(last_complete_quarter(as_of), 10),
        "all": PageSpec(None, 50),
    }
    return build_front_pages(mart, pages)


def mart_report_pack(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Build the service, cold-chain, freight, returns and price reports, from ``mart_dir`` or a newly built mart."""
    inputs = Inputs(spark, data_dir)
    mart = Mart(spark, mart_dir)
    if not mart_dir:
        run_concurrently(
            spark,
            lambda: builds.build_core(inputs, mart),
            lambda: builds.build_freight(inputs, mart, as_of),
            lambda: builds.price_gap_mart_build(spark, data_dir, mart.path),
        )
    return build_report_pack(mart)


def build_front_page(mart: Mart, period: Period | None, n_outlets: int) -> DataFrame:
    """Return ``rank``, ``label`` and ``shown`` (display text) for four network KPIs at rank 0, then the worst outlets.

    ``period`` filters orders, and their lines and deliveries, by order date; None disables the filter.
    """
    return build_front_pages(mart, {"page": PageSpec(period, n_outlets)}).drop("period")


def build_front_pages(mart: Mart, pages: Mapping[str, PageSpec]) -> DataFrame:
    """Return the ``build_front_page`` output for each named ``period``, in a single pass over the months they span."""
    periods = [page.period for page in pages.values()]
    overall_period = (
        None
        if None in periods
        else Period(
            min(period.first for period in periods),
            max(period.last for period in periods),
        )
    )
    mart.require(views.CORE_TABLES)
    tables = views.filter_to_period(mart.read(FRONT_PAGE_TABLES), overall_period)
    totals = scorecards.network_and_worst_outlets(
        *(tables[name] for name in FRONT_PAGE_TABLES), pages
    )
    exact_ratios = {
        name: ExactRatio(
            f"100 * {numerator}", denominator, NETWORK_KPI_FORMATS[name][1]
        )
        for name, (numerator, denominator) in scorecards.NETWORK_RATIOS.items()
    }
    kpi_columns = {
        label: concat(_format_decimal(name, decimals), lit(unit))
        for name, (label, decimals, unit) in NETWORK_KPI_FORMATS.items()
    }
    outlet_columns = {
        label: col(name).cast("string") for name, label in OUTLET_LABELS.items()
    }
    rounded = format_report(totals, exact=exact_ratios).withColumn(
        "fill_rate_pct", _format_decimal("fill_rate_eaches", 1)
    )
    labelled_values = when(
        col("rank") == 0, _build_labelled_array(kpi_columns)
    ).otherwise(_build_labelled_array(outlet_columns))
    return rounded.select("period", "rank", inline(labelled_values))


def build_report_pack(mart: Mart) -> DataFrame:
    """Return one row per report cell. Falls back to fuel cost if invoices are missing, and omits missing prices."""
    optional_tables = [
        name
        for name in ("fact_freight_invoices", builds.TOP_PRODUCTS_TABLE)
        if name in mart
    ]
    tables = mart.read([*views.CORE_TABLES, *optional_tables])
    mart_views = views.register_views(tables)
    if views.BILLED_FREIGHT_VIEW in mart_views:
        mart_views |= _compute_cold_chain_and_billed_freight(tables)
    routes = mart_views["route_lateness"].withColumn(
        "over_bar", timeliness.is_chronically_late()
    )
    reports = {
        "otif": timeliness.rank_regions(mart_views["otif_by_region"]),
        "routes": timeliness.worst_routes(routes, WORST_ROUTES),
        "cold_chain": rank_small_table(
            mart_views["cold_chain_excursions"], ["has_chilled_item"]
        ),
        **_build_freight_report(mart_views),
        "returns": returns.rank_by_credit(mart_views["returns_by_category"]),
    }
    if builds.TOP_PRODUCTS_TABLE in tables:
        reports["prices"] = tables[builds.TOP_PRODUCTS_TABLE]
    else:
        log.warning("The mart has no price tables, so the price report is left out")
    return union_all(_to_report_cells(name, df) for name, df in reports.items())


def _compute_cold_chain_and_billed_freight(tables: Tables) -> Tables:
    """Materialize the small cold-chain and billed freight views from a single scan of the order lines."""
    per_order = one_line_per_order(tables[views.LINES], tables["products"]).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        # Materialize the cache first; only then does the planner recognize that the rows are bucketed by order.
        per_order.count()
        mart_views = views.register_views(
            tables | {views.LINES: per_order},
            ["cold_chain_excursions", views.BILLED_FREIGHT_VIEW],
        )
        return dict(
            zip(
                mart_views,
                map_concurrently(
                    per_order.sparkSession, checkpoint, mart_views.values()
                ),
            )
        )
    finally:
        per_order.unpersist()


def _build_freight_report(mart_views: Tables) -> Tables:
    if views.BILLED_FREIGHT_VIEW in mart_views:
        billed = mart_views[views.BILLED_FREIGHT_VIEW]
        if not billed.filter("total_freight_cost_inr IS NOT NULL").isEmpty():
            return {"freight": rank_small_table(billed, ["warehouse_id"])}
    log.warning("The mart has no billed freight, so fuel cost is reported in its place")
    return {
        "fuel_proxy": rank_small_table(
            mart_views["freight_cost_proxy_by_warehouse"], ["warehouse_id"]
        )
    }


def _to_report_cells(report_name: str, rows: DataFrame) -> DataFrame:
    rounded = format_report(
        rows,
        exact={
            name: ratio for name, ratio in EXACT_RATIOS.items() if name in rows.columns
        },
    )
    numbered = rounded.withColumn("row_no", col("rank").cast("int")).drop("rank")
    return unpivot_to_cells(numbered, "row_no", HEADINGS).select(
        lit(report_name).alias("report"), "*"
    )


def _format_decimal(rounded: str, decimals: int) -> Column:
    return col(rounded).cast(f"decimal(28,{decimals})").cast("string")


def _build_labelled_array(columns_by_label: Mapping[str, Column]) -> Column:
    return array(
        *(
            struct(lit(label).alias("label"), column.alias("shown"))
            for label, column in columns_by_label.items()
        )
    )
