"""Cold-chain reports."""

from pyspark.sql import DataFrame, SparkSession

from supplymart.operators import cold_chain
from supplymart.plans.inputs import Inputs


def deliveries_with_cargo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery rows with known cargo, flagging those that contain a chilled item."""
    inputs = Inputs(spark, data_dir)
    return cold_chain.tag_chilled_deliveries(
        inputs.deliveries, inputs["order_lines"], inputs.products
    ).select(
        "delivery_id",
        "order_id",
        "warehouse_id",
        "route_id",
        "temperature_excursion_flag",
        "has_chilled_item",
    )


def cold_chain_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature excursions per 100 deliveries for chilled and non-chilled cargo."""
    inputs = Inputs(spark, data_dir)
    return cold_chain.excursion_rates(
        inputs.deliveries, inputs["order_lines"], inputs.products
    )


def cold_chain_monthly_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare chilled and non-chilled excursion rates by month and overall."""
    inputs = Inputs(spark, data_dir)
    return cold_chain.compare_monthly_excursion_rates(
        inputs.deliveries, inputs.orders, inputs["order_lines"], inputs.products
    )


def excursion_flag_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the excursion rate by cargo type, telematics vendor, warehouse monitoring and lateness."""
    inputs = Inputs(spark, data_dir)
    return cold_chain.excursion_rate_by_segment(
        inputs.deliveries, inputs["order_lines"], inputs.products, inputs["warehouses"]
    )


def cold_chain_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cold-chain return credit by warehouse and month, with the portion that followed a recorded excursion."""
    inputs = Inputs(spark, data_dir)
    return cold_chain.cold_chain_returns(
        inputs["returns_credit_notes"], inputs.deliveries
    )
