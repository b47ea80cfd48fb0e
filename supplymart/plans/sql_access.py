"""Query the mart's metrics as a SQL client would: through its stored view definitions, in a separate session."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from supplymart.concurrency import run_concurrently
from supplymart.periods import AS_OF, ONE_DAY, last_complete_month
from supplymart.plans import builds
from supplymart.plans.inputs import Inputs
from supplymart.sources.mart import Mart

HEADLINE_METRICS_SQL = """
    SELECT 'fill_rate_by_outlet' AS metric, 'all' AS period, outlet_id AS member_id,
           string(NULL) AS abc_class, string(NULL) AS return_reason_code, fill_rate_eaches AS value
    FROM fill_rate_by_outlet
    UNION ALL
    SELECT 'fill_rate_by_outlet', 'last_month', outlet_id, NULL, NULL, fill_rate_eaches
    FROM fill_rate_between(:from_day, :before_day)
    UNION ALL
    SELECT 'otif_by_region', 'all', region_id, NULL, NULL, otif_rate_60min_grace FROM otif_by_region
    UNION ALL
    SELECT 'route_lateness_ranking', 'all', route_id, NULL, NULL, pct_late_over_2hr FROM route_lateness
    UNION ALL
    SELECT 'cold_chain_excursions', 'all', has_chilled_item, NULL, NULL, excursions_per_100 FROM cold_chain_excursions
    UNION ALL
    SELECT 'fuel_proxy_by_warehouse', 'all', warehouse_id, NULL, NULL, double(total_fuel_cost_inr)
    FROM freight_cost_proxy_by_warehouse
    UNION ALL
    SELECT 'freight_mart_build', 'all', warehouse_id, NULL, NULL, freight_cost_per_delivered_each_inr
    FROM freight_cost_real_by_warehouse
    UNION ALL
    SELECT 'returns_by_class_and_reason', 'all', NULL, abc_class, return_reason_code,
           double(total_credit_note_value_inr)
    FROM returns_by_category
"""


def mart_sql_access(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Query each stored view's headline metric and last month's fill rate, using only SQL in a new session.

    The mart in ``mart_dir`` is not modified. If none is given, the core and freight tables are first built in a new
    directory.
    """
    inputs = Inputs(spark, data_dir)
    mart = Mart(spark, mart_dir)
    if not mart_dir:
        run_concurrently(
            spark,
            lambda: builds.build_core(inputs, mart),
            lambda: builds.build_freight(inputs, mart, as_of),
        )
    mart.require([*builds.CLEANED_TABLES, builds.INVOICES_TABLE])
    month = last_complete_month(as_of)
    return mart.sql_session().sql(
        HEADLINE_METRICS_SQL,
        {"from_day": month.first, "before_day": month.last + ONE_DAY},
    )
