"""Standalone output of each cleaning rule, for validating a rule without building the mart."""

from pyspark.sql import DataFrame, SparkSession

from supplymart.operators import cleaning, orders, price_history
from supplymart.plans.inputs import Inputs


def outlet_dimension_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted outlets with city names standardized and test accounts flagged."""
    return Inputs(spark, data_dir).outlets.select(
        "outlet_id",
        "outlet_code",
        "outlet_name",
        "city",
        "region_id",
        "city_clean",
        "is_test",
    )


def order_lines_in_eaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert order line quantities to eaches (single sellable units) so they can be summed across units of measure."""
    return Inputs(spark, data_dir).lines.select(
        "order_line_id",
        "order_id",
        "product_id",
        "qty_uom",
        "ordered_eaches",
        "allocated_eaches",
        "delivered_eaches",
    )


def order_times_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order creation timestamps using each source system's format, returning both source and local time."""
    return cleaning.parse_order_times(Inputs(spark, data_dir).orders).select(
        "order_id",
        "source_system",
        "order_date",
        "created_at_parsed",
        "created_at_local",
    )


def delivery_times_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse planned and actual arrival timestamps using each telematics vendor's format."""
    return cleaning.parse_delivery_times(Inputs(spark, data_dir).deliveries).select(
        "delivery_id",
        "telematics_vendor",
        "delay_minutes",
        "planned_arrival_parsed",
        "actual_arrival_parsed",
    )


def order_lines_priced_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order lines to the retail and list prices effective on the order date, excluding orphan lines."""
    inputs = Inputs(spark, data_dir)
    return price_history.price_as_of_order(
        inputs["order_lines"], inputs.orders, inputs["product_price_history"]
    )


def returns_sign_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credit note rows with raw and absolute quantities, since the sign is data entry noise."""
    return Inputs(spark, data_dir).returns.select(
        "credit_note_id",
        "order_id",
        "product_id",
        "return_qty",
        "return_qty_abs",
        "credit_note_value_inr",
    )


def reportable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders used in sales and fill rate metrics: not cancelled, and not from a test or deleted outlet."""
    inputs = Inputs(spark, data_dir)
    return orders.reportable_orders(inputs.orders, inputs.outlets).select(
        "order_id",
        "outlet_id",
        "region_id",
        "order_date",
        "order_status",
        "order_value_gross_inr",
    )
