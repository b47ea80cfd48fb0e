"""Canonical metric views, exposed to jobs as operators and to SQL clients as stored SQL under the same names."""

from collections.abc import Callable, Iterable, Sequence
from importlib import resources
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from supplymart.operators import (
    cold_chain,
    details,
    fill_rate,
    freight,
    inventory,
    returns,
    sales,
    timeliness,
)
from supplymart.periods import Period
from supplymart.sources.mart import Mart, Tables


class View(NamedTuple):
    """A view definition: an operator and the mart tables passed to it as arguments."""

    define: Callable[..., DataFrame]
    tables: tuple[str, ...]


LINES = "fact_order_lines_clean"
ORDERS = "fact_orders_clean"
DELIVERIES = "fact_deliveries_clean"

FILL_RATE_VIEW = "fill_rate_by_outlet"
BILLED_FREIGHT_VIEW = "freight_cost_real_by_warehouse"
CORE_VIEWS = {
    FILL_RATE_VIEW: View(fill_rate.by_outlet, (LINES, ORDERS, "dim_outlets")),
    "otif_by_region": View(
        timeliness.otif_by_region, (DELIVERIES, ORDERS, "dim_outlets", "regions")
    ),
    "route_lateness": View(timeliness.route_lateness, (DELIVERIES,)),
    "cold_chain_excursions": View(
        cold_chain.excursion_rates, (DELIVERIES, LINES, "products")
    ),
    "freight_cost_proxy_by_warehouse": View(freight.fuel_proxy, (DELIVERIES, LINES)),
    "returns_by_category": View(
        returns.by_class_and_reason, ("fact_returns_clean", "products")
    ),
}
METRIC_VIEWS = {
    **CORE_VIEWS,
    BILLED_FREIGHT_VIEW: View(
        freight.billed_cost, ("warehouses", "fact_freight_invoices", DELIVERIES, LINES)
    ),
}
CORE_TABLES = tuple(
    dict.fromkeys(
        ["warehouses", *(name for view in CORE_VIEWS.values() for name in view.tables)]
    )
)
# Maps each metric view SQL script in ``definitions`` to the tables it requires.
STORED_VIEWS = {
    "core_views": CORE_TABLES,
    "freight_views": (*CORE_TABLES, "fact_freight_invoices"),
}
_STORE_DEFINITIONS_LOCK = Lock()

NEAR_EXPIRY_VIEW = "near_expiry_stock"
_ORDER_LOCATION_TABLES = (ORDERS, "dim_outlets", "regions")
# Additional views, mostly at a grain that can be rolled up to any scope.
DETAIL_VIEWS = {
    "fill_detail": View(
        details.fill_detail, (LINES, *_ORDER_LOCATION_TABLES, DELIVERIES)
    ),
    "otif_detail": View(details.otif_detail, (DELIVERIES, *_ORDER_LOCATION_TABLES)),
    "lateness_detail": View(
        details.lateness_detail, (DELIVERIES, *_ORDER_LOCATION_TABLES)
    ),
    "excursion_detail": View(
        details.excursion_detail,
        (DELIVERIES, *_ORDER_LOCATION_TABLES, LINES, "products"),
    ),
    "returns_detail": View(
        details.returns_detail,
        ("fact_returns_clean", *_ORDER_LOCATION_TABLES, "products"),
    ),
    "fill_rate_weekly_change": View(
        details.weekly_change_detail, (LINES, *_ORDER_LOCATION_TABLES, "products")
    ),
    "freight_detail": View(
        freight.cost_and_cases_by_day,
        ("current_invoices", "warehouses", DELIVERIES, ORDERS, LINES),
    ),
    "price_detail": View(
        details.price_detail, ("competitor_price_gap", "order_lines", "products")
    ),
    "discontinued_orders": View(
        sales.discontinued_orders, (LINES, ORDERS, "dim_outlets", "products")
    ),
    NEAR_EXPIRY_VIEW: View(
        inventory.near_expiry_stock, ("fact_inventory_clean", "products", "warehouses")
    ),
}
ALL_VIEWS = METRIC_VIEWS | DETAIL_VIEWS

ALL_REGIONS = "All"
_WORST_OUTLETS_BY_SCOPE_SQL = f"""
    SELECT * FROM (
        SELECT scope,
               row_number() OVER (PARTITION BY scope ORDER BY fill_rate_eaches, outlet_id) AS rank,
               outlet_id, outlet_code, fill_rate_eaches
        FROM {FILL_RATE_VIEW} LATERAL VIEW explode(array('{ALL_REGIONS}', string(region_id))) AS scope
        WHERE fill_rate_eaches IS NOT NULL AND array_contains(:scopes, scope)
    )
    WHERE rank <= :n
"""


def register_views(tables: Tables, names: Iterable[str] = METRIC_VIEWS) -> Tables:
    """Create or replace a temp view for each named view whose required tables are in ``tables``.

    Temp views are session-scoped. Other sessions get the metric views from ``Mart.sql_session``.
    """
    registered_views = {}
    for name in names:
        view = ALL_VIEWS[name]
        if tables.keys() >= set(view.tables):
            registered_views[name] = view.define(
                *(tables[table] for table in view.tables)
            )
            registered_views[name].createOrReplaceTempView(name)
    return registered_views


def store_view_definitions(mart: Mart) -> None:
    """Write each metric view's SQL to the mart if its required tables exist, overwriting earlier definitions."""
    with _STORE_DEFINITIONS_LOCK:
        for name, required_tables in STORED_VIEWS.items():
            if all(table in mart for table in required_tables):
                script = resources.files(__package__) / "definitions" / f"{name}.sql"
                mart.store_views(name, script.read_text("utf-8"))


def filter_to_period(tables: Tables, period: Period | None) -> Tables:
    """Return the core tables with orders, order lines and deliveries filtered to order dates in ``period``.

    All three are partitioned by order month, so partition pruning applies even if order ids are not chronological.
    """
    if period is None:
        return tables
    partition_filter = col("order_month").between(
        period.first.replace(day=1), period.last
    )
    date_columns = {ORDERS: "order_date", LINES: "ordered_on", DELIVERIES: "ordered_on"}
    return tables | {
        name: tables[name].filter(partition_filter & period.covers(column))
        for name, column in date_columns.items()
    }


def query_mart(
    mart: Mart, sql: str, parameters: dict[str, object] | None = None
) -> DataFrame:
    """Run SQL over a mart's tables, stored views and detail views. ``:name`` parameters are bound, not interpolated."""
    session = mart.sql_session()
    tables = Mart(session, mart.path).read_all()
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    register_views(tables, DETAIL_VIEWS)
    return session.sql(sql, args=parameters)


def worst_outlets_by_scope(
    spark: SparkSession, scopes: Sequence[str], n: int
) -> DataFrame:
    """Return the bottom ``n`` outlets in the registered fill rate view per scope (a region id string or ``All``)."""
    return spark.sql(
        _WORST_OUTLETS_BY_SCOPE_SQL, args={"scopes": lit(list(scopes)), "n": n}
    )
