"""The inventory mart build, and reports on expiry and allocation."""

import logging

from pyspark.sql import DataFrame, SparkSession

from supplymart.functions.times import with_month
from supplymart.operators import inventory
from supplymart.plans import views
from supplymart.plans.inputs import Inputs
from supplymart.sources.mart import Mart
from supplymart.workspace import checkpoint

log = logging.getLogger(__name__)


def inventory_mart_build(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Store valid snapshots with their stock value, quarantine invalid rows and register the near-expiry view.

    Returns a load summary by warehouse, date and outcome. Logs warnings for quarantined rows and snapshot gaps.
    """
    inputs = Inputs(spark, data_dir)
    mart = Mart(spark, mart_dir)
    inputs.require(["inventory_snapshots", "warehouses", "products"])
    validated = checkpoint(
        inventory.validate_snapshots(
            inputs["inventory_snapshots"], inputs["warehouses"], inputs.products
        )
    )
    stored_tables = mart.store_all(
        {
            "fact_inventory_clean": with_month(
                inventory.get_valid_snapshots(validated),
                "snapshot_date",
                "snapshot_month",
            ),
            "inventory_quarantine": inventory.get_quarantined_snapshots(validated),
        }
    )
    views.register_views(
        stored_tables
        | {"products": inputs.products, "warehouses": inputs["warehouses"]},
        [views.NEAR_EXPIRY_VIEW],
    )
    summary = checkpoint(inventory.summarize_snapshots(*stored_tables.values()))
    _log_quality_issues(summary)
    return summary


def near_expiry_stock(
    spark: SparkSession, data_dir: str, horizon_days: int = inventory.NEAR_EXPIRY_DAYS
) -> DataFrame:
    """Compute the value of expired and near-expiry stock in each warehouse's latest snapshot."""
    inputs = Inputs(spark, data_dir)
    return inventory.near_expiry_stock(
        inputs.latest_stock, inputs.products, inputs["warehouses"], horizon_days
    )


def unallocated_stock_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether stock was available for each under-allocated order line in its warehouse's last snapshot."""
    inputs = Inputs(spark, data_dir)
    return inventory.check_unallocated(
        inputs.lines,
        inputs.orders,
        inputs.outlets,
        inputs.deliveries,
        inputs.products,
        inputs.stock,
    )


def expiry_loss_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the quantity and value of stock that will expire unsold at the recent sales rate."""
    inputs = Inputs(spark, data_dir)
    return inventory.project_expiry(
        inputs.latest_stock,
        inputs.lines,
        inputs.orders,
        inputs.deliveries,
        inputs.products,
    )


def _log_quality_issues(summary: DataFrame) -> None:
    for outcome, row_count in (
        summary.filter("outcome <> 'loaded'")
        .groupBy("outcome")
        .sum("row_count")
        .collect()
    ):
        log.warning("%d stock rows are quarantined as %s", row_count, outcome)
    gaps = summary.filter(
        summary["days_since_previous"] > inventory.SNAPSHOT_INTERVAL_DAYS
    )
    for warehouse_id, gap_count in gaps.groupBy("warehouse_id").count().collect():
        log.warning(
            "Warehouse %d went over a week without a count %d times",
            warehouse_id,
            gap_count,
        )
