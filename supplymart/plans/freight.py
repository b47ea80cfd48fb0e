"""Reports on the carrier billing feed and on freight cost."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from supplymart.operators import billing, freight
from supplymart.operators.levels import union_all
from supplymart.periods import AS_OF, history
from supplymart.plans.inputs import Inputs


def freight_invoice_ingest(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Parse raw billing responses into typed invoice rows for the reporting window, in rupees and local time."""
    return billing.build_invoice_fact(
        Inputs(spark, data_dir)["carrier_responses"], history(as_of)
    )


def carrier_dimension_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each carrier from the billing service."""
    return billing.carriers(Inputs(spark, data_dir)["carrier_responses"])


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile which fields appear in the invoice feed, and when, to detect schema drift."""
    return billing.profile_feed_fields(Inputs(spark, data_dir)["carrier_responses"])


def invoice_cursor_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each paginated invoice pull is complete, and report the resume point for incomplete pulls."""
    return billing.validate_cursor_chains(Inputs(spark, data_dir)["carrier_responses"])


def fuel_proxy_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute manually entered fuel cost per delivered unit by warehouse, as a proxy when invoices are missing."""
    inputs = Inputs(spark, data_dir)
    return freight.fuel_proxy(inputs.deliveries, inputs.lines)


def freight_cost_with_fallback(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return freight cost per unit for the ``full`` and ``core_only`` refresh scenarios."""
    inputs = Inputs(spark, data_dir)
    proxy = freight.fuel_proxy(inputs.deliveries, inputs.lines)
    billed_by_scenario = {"full": _billed_cost(inputs, as_of), "core_only": None}
    return union_all(
        freight.get_cost_with_fallback(billed, proxy).select(
            lit(scenario).alias("scenario"), "*"
        )
        for scenario, billed in billed_by_scenario.items()
    )


def freight_cost_spread(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Measure the spread of billed cost per unit across warehouses, and check for warehouses with no billed cost."""
    return freight.cost_spread(_billed_cost(Inputs(spark, data_dir), as_of))


def freight_per_case_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute billed cost per delivered case by warehouse and quarter, deduplicating invoices and orders."""
    inputs = Inputs(spark, data_dir)
    return freight.cost_per_case_by_quarter(
        inputs.invoice_records,
        inputs["warehouses"],
        inputs.deliveries,
        inputs.orders,
        inputs.lines,
    )


def outlet_cost_to_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost to serve (allocated billed freight plus credit notes) per delivered unit by outlet and quarter."""
    inputs = Inputs(spark, data_dir)
    return freight.cost_to_serve(
        inputs.invoice_records,
        inputs["warehouses"],
        inputs.deliveries,
        inputs.orders,
        inputs.lines,
        inputs.returns,
    )


def freight_leakage_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize freight cost leakage by carrier: disputed invoices, detention charges and cost per kilometre."""
    inputs = Inputs(spark, data_dir)
    return freight.leakage_by_carrier(
        inputs.invoice_records, billing.carriers(inputs["carrier_responses"])
    )


def freight_double_counting(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Measure how much duplicate invoices inflate the published freight total for each warehouse code."""
    records = Inputs(spark, data_dir).invoice_records
    return freight.measure_double_counting(
        records.filter(history(as_of).covers("invoice_date"))
    )


def freight_fuel_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile invoices with recorded deliveries and fuel cost by warehouse, route and day."""
    inputs = Inputs(spark, data_dir)
    return freight.reconcile_with_deliveries(
        inputs.invoice_records, inputs["warehouses"], inputs.deliveries
    )


def _billed_cost(inputs: Inputs, as_of: date) -> DataFrame:
    invoices = billing.build_invoice_fact(inputs["carrier_responses"], history(as_of))
    return freight.billed_cost(
        inputs["warehouses"], invoices, inputs.deliveries, inputs.lines
    )
