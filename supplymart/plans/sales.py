"""Reports on sales, shortages and returns."""

from pyspark.sql import DataFrame, SparkSession

from supplymart.operators import price_history, returns, sales
from supplymart.plans.inputs import Inputs
from supplymart.sources.mart import Mart
from supplymart.workspace import store


def returns_by_class_and_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate returned quantity and credit by ABC class and reason, ranked by descending credit."""
    inputs = Inputs(spark, data_dir)
    return returns.rank_by_credit(
        returns.by_class_and_reason(inputs.returns, inputs.products)
    )


def returns_share_of_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credit note value as a percentage of dispatched value per category, with the top return reason."""
    inputs = Inputs(spark, data_dir)
    return returns.credit_share_of_dispatched_value(
        inputs.returns, inputs["order_lines"], inputs.orders, inputs.products
    )


def repeated_credit_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate credit notes and the amount that the returns reports double-count because of them."""
    return returns.find_duplicate_credit_notes(
        Inputs(spark, data_dir)["returns_credit_notes"]
    )


def credit_note_reconciliation(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Reconcile credit against dispatches per order and product, and store unreconciled notes for review."""
    inputs = Inputs(spark, data_dir)
    inputs.require(["returns_credit_notes", "outlet_orders", "order_lines"])
    credit_notes_df = inputs["returns_credit_notes"]
    reconciled_df = store(
        returns.reconcile_credit(credit_notes_df, inputs.orders, inputs["order_lines"])
    )
    Mart(spark, mart_dir).store(
        "credit_note_review",
        returns.find_unreconciled_credit_notes(credit_notes_df, reconciled_df),
    )
    return reconciled_df


def top_skus_by_value(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the top ``n`` products by ordered value, including cancelled and test orders."""
    return sales.top_products_by_value(Inputs(spark, data_dir)["order_lines"], n)


def discontinued_sku_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlets that ordered a product after it was discontinued."""
    inputs = Inputs(spark, data_dir)
    return sales.discontinued_orders(
        inputs["order_lines"], inputs.orders, inputs.outlets, inputs.products
    )


def revenue_at_historical_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue from delivered units per month and category at both historical and current list prices."""
    inputs = Inputs(spark, data_dir)
    return price_history.revenue_at_historical_and_current_prices(
        inputs.lines,
        inputs.orders,
        inputs.outlets,
        inputs.products,
        inputs["product_price_history"],
    )


def approx_outlet_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct outlets that ordered each product, per month and over all history."""
    inputs = Inputs(spark, data_dir)
    return sales.estimate_outlet_reach(inputs["order_lines"], inputs.orders)


def frequent_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the outlet and product pairs with the most frequent short deliveries."""
    inputs = Inputs(spark, data_dir)
    return sales.find_frequent_shortages(inputs["order_lines"], inputs.orders)
