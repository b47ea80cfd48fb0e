"""Data-quality reports on the operational tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from supplymart.operators import (
    audits,
    cleaning,
    outlet_identity,
    price_history,
    returns,
)
from supplymart.periods import AS_OF, last_complete_quarter
from supplymart.plans import builds
from supplymart.plans.inputs import Inputs
from supplymart.sources.mart import Mart

# Categorical columns whose exact values the cleaning rules and report filters depend on.
CODE_COLUMNS = {
    "order_lines": ["qty_uom"],
    "outlet_orders": ["order_status", "source_system"],
    "deliveries": ["telematics_vendor", "delivery_status"],
    "returns_credit_notes": ["return_reason_code"],
    "outlets": ["city"],
    "products": ["brand"],
    "regions": ["region_name"],
}
# (child table, foreign key column, parent table)
FOREIGN_KEYS = (
    ("outlets", "region_id", "regions"),
    ("outlet_orders", "outlet_id", "outlets"),
    ("order_lines", "order_id", "outlet_orders"),
    ("order_lines", "product_id", "products"),
    ("deliveries", "order_id", "outlet_orders"),
    ("deliveries", "warehouse_id", "warehouses"),
    ("returns_credit_notes", "order_id", "outlet_orders"),
    ("returns_credit_notes", "product_id", "products"),
    ("product_price_history", "product_id", "products"),
)


def core_build_audit(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return counts and results for the core build checks, computed from the sources or as recorded in ``mart_dir``."""
    if mart_dir:
        return builds.run_recorded_checks(Mart(spark, mart_dir))
    inputs = Inputs(spark, data_dir)
    priced_lines = price_history.price_as_of_order(
        inputs.lines, inputs.orders, inputs["product_price_history"]
    )
    return audits.run_core_checks(
        builds.clean_core_tables(inputs) | {builds.PRICED_TABLE: priced_lines}
    )


def order_line_exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize raw order lines by month, split into reported lines and lines excluded by each rule."""
    inputs = Inputs(spark, data_dir)
    return audits.summarize_line_exclusions(
        inputs.lines, inputs.orders, inputs["outlets"]
    )


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose header total differs from the sum of their lines by at least one rupee."""
    inputs = Inputs(spark, data_dir)
    return audits.find_order_total_mismatches(inputs.orders, inputs["order_lines"])


def outlet_identity_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlets that share a name and city, or a tax number, and check whether their other identifiers differ."""
    return outlet_identity.find_identity_collisions(Inputs(spark, data_dir)["outlets"])


def outlet_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster outlets into connected components by shared tax and phone numbers.

    Clusters reveal common owners, duplicate records and test accounts.
    """
    return outlet_identity.cluster_outlets(Inputs(spark, data_dir)["outlets"])


def period_completeness(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Daily order volume of the last complete quarter, with days flagged on which data seems to be missing."""
    return audits.daily_order_volume(
        Inputs(spark, data_dir).orders, last_complete_quarter(as_of)
    )


def negative_returns_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of negative return quantities by reason and disposition, to test whether they are noise."""
    return returns.negative_share_by_segment(
        Inputs(spark, data_dir)["returns_credit_notes"]
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and exact distinct counts for every column of the operational tables."""
    return audits.profile_columns(Inputs(spark, data_dir).operational_tables())


def code_value_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw value counts for the code, city, brand and region columns."""
    return audits.profile_value_counts(
        Inputs(spark, data_dir).operational_tables(), CODE_COLUMNS
    )


def price_window_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps and invalid date ranges in the price history, and the order lines affected by each."""
    inputs = Inputs(spark, data_dir)
    return price_history.audit_price_windows(
        inputs["product_price_history"], inputs["order_lines"], inputs.orders
    )


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows with null or orphaned foreign keys, which inner joins would silently drop."""
    return audits.orphan_keys(
        Inputs(spark, data_dir).operational_tables(), FOREIGN_KEYS
    )


def delay_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored delays with recorded arrival times for each telematics vendor."""
    return audits.check_delay_consistency(
        cleaning.parse_delivery_times(Inputs(spark, data_dir).deliveries)
    )
