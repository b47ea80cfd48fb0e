"""Service reports: fill rate, on-time-in-full (OTIF) and lateness."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from supplymart.operators import fill_rate, scorecards, timeliness
from supplymart.operators.orders import filter_by_order_id_range
from supplymart.periods import AS_OF, last_complete_month
from supplymart.plans import views
from supplymart.plans.inputs import Inputs


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overview KPIs over all history: OTIF, fill rate, chilled excursions and chronically late routes."""
    inputs = Inputs(spark, data_dir)
    tables = (
        inputs.lines,
        inputs.orders,
        inputs.outlets,
        inputs.deliveries,
        inputs["regions"],
        inputs.products,
    )
    return scorecards.network_kpis(scorecards.network_totals(*tables))


def worst_outlets_last_month(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, n: int = 5
) -> DataFrame:
    """Return the ``n`` outlets with the lowest unit fill rate in the last complete month."""
    inputs = Inputs(spark, data_dir)
    orders_df = inputs.orders.filter(last_complete_month(as_of).covers("order_date"))
    return fill_rate.worst_outlets(
        filter_by_order_id_range(inputs.lines, orders_df), orders_df, inputs.outlets, n
    )


def worst_outlets_case_fill(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, n: int = 5
) -> DataFrame:
    """Return the open outlets with the lowest case fill rate in the last complete month, with their unit fill rate."""
    inputs = Inputs(spark, data_dir)
    orders_df = inputs.orders.filter(last_complete_month(as_of).covers("order_date"))
    return fill_rate.worst_outlets_in_cases(
        filter_by_order_id_range(inputs.lines, orders_df), orders_df, inputs.outlets, n
    )


def regional_manager_report(
    spark: SparkSession, data_dir: str, scopes: Sequence[str] | None = None, n: int = 10
) -> DataFrame:
    """Register the fill rate view and return the ``n`` outlets with the lowest fill rate in each scope.

    A scope is a region id as a string, or ``All`` for head office. By default every scope is reported.
    """
    inputs = Inputs(spark, data_dir)
    fill_rate.by_outlet(
        inputs.lines, inputs.orders, inputs.outlets
    ).createOrReplaceTempView(views.FILL_RATE_VIEW)
    if scopes is None:
        scopes = [
            views.ALL_REGIONS,
            *(
                str(row.region_id)
                for row in inputs["regions"].select("region_id").collect()
            ),
        ]
    return views.worst_outlets_by_scope(spark, scopes, n)


def fill_rate_by_outlet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate (delivered units / ordered units) of every active outlet over all history."""
    inputs = Inputs(spark, data_dir)
    return fill_rate.by_outlet(inputs.lines, inputs.orders, inputs.outlets)


def fill_rate_period_ranking(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank all outlets by ascending fill rate, for the last complete month and for all history."""
    inputs = Inputs(spark, data_dir)
    periods = {"last_month": last_complete_month(as_of), "all": None}
    return fill_rate.rank_outlets_by_period(
        inputs.lines, inputs.orders, inputs.outlets, periods
    )


def fill_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unit and case fill rates for the network and each region, warehouse, route and outlet."""
    inputs = Inputs(spark, data_dir)
    return fill_rate.by_level(
        inputs.lines, inputs.orders, inputs.outlets, inputs.deliveries
    )


def fill_rate_change_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which product categories moved each region's fill rate from one week to the next."""
    inputs = Inputs(spark, data_dir)
    return fill_rate.weekly_change_by_category(
        inputs.lines, inputs.orders, inputs.outlets, inputs.products
    )


def shortfall_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the shortfall per warehouse and month into unallocated units and units lost after picking."""
    inputs = Inputs(spark, data_dir)
    return fill_rate.shortfall_by_stage(
        inputs.lines, inputs.orders, inputs.outlets, inputs.deliveries
    )


def otif_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute OTIF per region, both strict and with a one-hour grace period, ranked worst first."""
    inputs = Inputs(spark, data_dir)
    return timeliness.rank_regions(
        timeliness.otif_by_region(
            inputs.deliveries, inputs.orders, inputs.outlets, inputs["regions"]
        )
    )


def otif_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute status-based and quantity-based OTIF per region, warehouse, route and outlet."""
    inputs = Inputs(spark, data_dir)
    return timeliness.otif_by_level(
        inputs.deliveries, inputs.orders, inputs.outlets, inputs["order_lines"]
    )


def fiscal_quarter_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fill rate and OTIF per region and fiscal quarter for board reporting."""
    inputs = Inputs(spark, data_dir)
    return scorecards.kpis_by_fiscal_quarter(
        inputs.orders,
        inputs.outlets,
        inputs["regions"],
        inputs.lines,
        inputs.deliveries,
    )


def daily_operations_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the canonical summary of orders, shortfalls, late deliveries, excursions and credit per day and region."""
    inputs = Inputs(spark, data_dir)
    return scorecards.daily_operations(
        inputs.orders, inputs.outlets, inputs.lines, inputs.deliveries, inputs.returns
    )


def route_lateness_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes that meet the minimum delivery count by their share of deliveries over two hours late."""
    return timeliness.rank_routes(
        timeliness.route_lateness(Inputs(spark, data_dir).deliveries)
    )


def worst_routes(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the ``n`` routes with the highest share of deliveries over two hours late, for the overview page."""
    return timeliness.worst_routes(
        timeliness.route_lateness(Inputs(spark, data_dir).deliveries), n
    )


def delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean delay per region and for the network, to distinguish systemic problems from local ones."""
    inputs = Inputs(spark, data_dir)
    return timeliness.delay_profile(inputs.deliveries, inputs.orders, inputs.outlets)


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate delay percentiles for the network, each warehouse and each route."""
    return timeliness.delay_percentiles(Inputs(spark, data_dir).deliveries)
