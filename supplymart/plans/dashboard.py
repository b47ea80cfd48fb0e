"""Dashboard panels, sorted worst first and formatted for display. Reads only from an existing mart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from supplymart.operators import freight, returns, timeliness
from supplymart.operators.presentation import format_report, in_region
from supplymart.operators.ranking import rank_top_n
from supplymart.periods import Period
from supplymart.plans import builds, mart_reports, views
from supplymart.sources.mart import Mart

WORST_OUTLETS = 5

# Display headings for the rate columns that are formatted as percentages.
RATE_HEADINGS = {
    "fill_rate_eaches": "Unit fill %",
    **{
        name: mart_reports.HEADINGS[name]
        for name in ("otif_rate_60min_grace", "otif_rate_strict", "pct_late_over_2hr")
    },
}


def build_panels(
    mart: Mart,
    region_id: int | None = None,
    period: Period | None = None,
    n_outlets: int = WORST_OUTLETS,
) -> dict[str, DataFrame]:
    """Build the panels, keyed by title. ``period`` applies only to the front page; other panels cover all history.

    ``region_id`` filters the outlet and region panels to one region. After a core-only refresh, freight falls back
    to fuel cost and the price panel is omitted.
    """
    front_page = mart_reports.build_front_page(mart, period, n_outlets)
    tables = mart.read_all()
    mart_views = views.register_views(tables)
    outlet_fill_rates = in_region(mart_views[views.FILL_RATE_VIEW], region_id).filter(
        "fill_rate_eaches IS NOT NULL"
    )
    freight_cost = freight.get_cost_with_fallback(
        mart_views.get(views.BILLED_FREIGHT_VIEW),
        mart_views["freight_cost_proxy_by_warehouse"],
    )
    panels = {
        "Front page": front_page,
        "Worst outlets": rank_top_n(
            outlet_fill_rates, ["fill_rate_eaches", "outlet_id"], n_outlets
        ),
        "On time and in full": in_region(
            timeliness.rank_regions(mart_views["otif_by_region"]), region_id
        ),
        "Worst routes": timeliness.worst_routes(
            mart_views["route_lateness"], mart_reports.WORST_ROUTES
        ),
        "Cold chain": mart_views["cold_chain_excursions"].orderBy(
            desc("has_chilled_item")
        ),
        "Freight": freight_cost.orderBy("warehouse_id"),
        "Returns": returns.rank_by_credit(mart_views["returns_by_category"]),
    }
    if builds.TOP_PRODUCTS_TABLE in tables:
        panels["Price position"] = tables[builds.TOP_PRODUCTS_TABLE].orderBy("rank")
    return {title: _format_for_display(df) for title, df in panels.items()}


def _format_for_display(df: DataFrame) -> DataFrame:
    rate_columns = [name for name in df.columns if name in RATE_HEADINGS]
    amount_columns = [
        name
        for name, dtype in df.dtypes
        if dtype == "double" and name not in rate_columns
    ]
    return format_report(df, rate_columns, amount_columns, RATE_HEADINGS)
