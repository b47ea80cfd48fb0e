"""Freight and delivery cost metrics.

Invoices reference a warehouse, a route and a day but have no order or delivery key, so billed amounts and
delivered quantities are always aggregated separately before being combined. ``records`` is the output
of ``billing.invoice_records``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, regexp_extract, trunc

from supplymart.functions.numbers import (
    MONEY_TYPE,
    sum_money,
    sum_money_or_zero,
    percent,
    ratio,
    rounded_ratio,
    sums,
)
from supplymart.functions.times import iso_clock
from supplymart.operators.billing import arrival_order, get_latest_invoices
from supplymart.operators.cleaning import distinct_deliveries
from supplymart.operators.levels import union_all
from supplymart.operators.orders import (
    eaches_and_cases_by_order,
    eaches_by_order,
    first_delivery_by_order,
)
from supplymart.operators.shuffles import skew_safe_join
from supplymart.workspace import checkpoint, store


def fuel_proxy(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute manually entered fuel cost per delivered each by warehouse, the fallback when no invoices are loaded.

    ``total_fuel_cost_inr`` counts a delivery's cost once per order line, which overstates it but matches
    the published report. ``fuel_cost_once_inr`` counts it once per delivery row.
    """
    delivery_key = ["delivery_id", "order_id", "warehouse_id", "fuel_cost_inr"]
    deduplicated = deliveries.groupBy(delivery_key).agg(count("*").alias("copies"))
    return (
        skew_safe_join(deduplicated, eaches_by_order(lines), "order_id")
        .groupBy("warehouse_id")
        .agg(
            count("*").alias("total_deliveries"),
            sum_money(expr("fuel_cost_inr * (copies * line_count)")).alias(
                "total_fuel_cost_inr"
            ),
            sum_money(expr("fuel_cost_inr * copies")).alias("fuel_cost_once_inr"),
            expr("sum(delivered_eaches * copies) AS total_delivered_eaches"),
        )
        .withColumn(
            "fuel_cost_per_each_inr",
            ratio("total_fuel_cost_inr", "total_delivered_eaches"),
        )
    )


def billed_cost(
    warehouses: DataFrame, invoices: DataFrame, deliveries: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute billed freight per delivered each for every warehouse, leaving missing totals null.

    All invoice rows are included regardless of status, and an order's eaches are counted once per delivery row.
    """
    invoice_totals = invoices.groupBy("warehouse_code").agg(
        sum_money("amount_inr").alias("total_freight_cost_inr"),
        sum_money("detention_charge_inr").alias("total_detention_inr"),
        count("*").alias("invoice_count"),
    )
    delivery_totals = (
        skew_safe_join(deliveries, eaches_by_order(lines), "order_id")
        .groupBy("warehouse_id")
        .agg(F.sum("delivered_eaches").alias("total_delivered_eaches"))
    )
    return (
        warehouses.join(invoice_totals, "warehouse_code", "left")
        .join(delivery_totals, "warehouse_id", "left")
        .select(
            "warehouse_id",
            "warehouse_code",
            "warehouse_name",
            "total_freight_cost_inr",
            "total_detention_inr",
            "invoice_count",
            "total_delivered_eaches",
            ratio("total_freight_cost_inr", "total_delivered_eaches").alias(
                "freight_cost_per_delivered_each_inr"
            ),
        )
    )


def get_cost_with_fallback(
    billed_costs: DataFrame | None, proxy_costs: DataFrame
) -> DataFrame:
    """Use ``billed_cost`` if provided and any warehouse has a cost, else ``fuel_proxy``. Sources are never mixed."""
    if billed_costs is not None:
        billed_costs = checkpoint(billed_costs)
    if (
        billed_costs is None
        or billed_costs.filter("total_freight_cost_inr IS NOT NULL").isEmpty()
    ):
        costs = proxy_costs
        basis = "proxy"
        cost_column = "total_fuel_cost_inr"
    else:
        costs = billed_costs
        basis = "billed"
        cost_column = "total_freight_cost_inr"
    return costs.select(
        "warehouse_id",
        lit(basis).alias("cost_basis"),
        col(cost_column).alias("total_cost_inr"),
        "total_delivered_eaches",
        rounded_ratio(cost_column, "total_delivered_eaches", 2)
        .try_cast(MONEY_TYPE)
        .alias("cost_per_each_inr"),
    )


def cost_spread(billed_costs: DataFrame) -> DataFrame:
    """Summarize ``billed_cost`` in one row: warehouse coverage and the relative spread from min to max cost."""
    costs = billed_costs.selectExpr(
        "warehouse_id", "freight_cost_per_delivered_each_inr AS cost"
    )
    summary = costs.selectExpr(
        "count(*) AS warehouse_count",
        "count_if(cost IS NULL) AS uncovered_count",
        "count_if(cost IS NULL) = 0 AS passed",
        "min(cost) AS min_cost_inr",
        "max(cost) AS max_cost_inr",
        "min_by(warehouse_id, (cost, warehouse_id)) FILTER (WHERE cost IS NOT NULL) AS cheapest_warehouse_id",
        "min_by(warehouse_id, (-cost, warehouse_id)) FILTER (WHERE cost IS NOT NULL) AS dearest_warehouse_id",
    )
    return summary.selectExpr(
        "*", "try_divide(max_cost_inr - min_cost_inr, min_cost_inr) AS spread"
    )


def cost_per_case_by_quarter(
    records: DataFrame,
    warehouses: DataFrame,
    deliveries: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Compute billed freight per delivered case by warehouse and quarter, counting each invoice and order once."""
    return (
        cost_and_cases_by_day(
            _deduplicate_invoices(records), warehouses, deliveries, orders, lines
        )
        .groupBy("warehouse_id", trunc("day", "quarter").alias("quarter_start"))
        .agg(
            sum_money("freight_inr").alias("freight_cost_inr"),
            F.sum("delivered_cases").alias("delivered_cases"),
        )
        .filter("quarter_start IS NOT NULL")
        .withColumn("cost_per_case_inr", ratio("freight_cost_inr", "delivered_cases"))
    )


def cost_and_cases_by_day(
    invoices: DataFrame,
    warehouses: DataFrame,
    deliveries: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Union each current invoice's ``freight_inr`` with each order's ``delivered_cases``, for known warehouses."""
    delivered_cases = (
        orders.join(eaches_and_cases_by_order(lines), "order_id")
        .join(first_delivery_by_order(deliveries), "order_id")
        .join(warehouses.select("warehouse_id"), "warehouse_id")
        .selectExpr("warehouse_id", "order_date AS day", "delivered_cases")
    )
    return union_all([_billed_by_day(invoices, warehouses), delivered_cases])


def cost_to_serve(
    records: DataFrame,
    warehouses: DataFrame,
    deliveries: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    returns: DataFrame,
) -> DataFrame:
    """Compute freight, credit and their combined cost per delivered each, by outlet and order quarter.

    A warehouse's quarterly freight is allocated pro rata by delivered eaches to the orders first shipped from it.
    If they delivered nothing, it is assigned to a null outlet to preserve quarterly totals. All orders with an
    order date are included, regardless of status or outlet.
    """
    pool_key = ["warehouse_id", "quarter_start"]
    weights = (
        lines.filter("delivered_eaches > 0")
        .groupBy("order_id")
        .agg(*sums("delivered_eaches"))
    )
    order_credits = returns.groupBy("order_id").agg(
        F.sum("credit_note_value_inr").alias("credit_inr")
    )
    outlet_totals = store(
        orders.filter("order_date IS NOT NULL")
        .join(weights, "order_id", "left")
        .join(order_credits, "order_id", "left")
        .join(first_delivery_by_order(deliveries), "order_id", "left")
        .groupBy(
            "outlet_id",
            "warehouse_id",
            trunc("order_date", "quarter").alias("quarter_start"),
        )
        .agg(*sums("delivered_eaches", "credit_inr"))
    )
    billed_costs = _billed_by_day(
        _deduplicate_invoices(records), warehouses
    ).withColumn("quarter_start", trunc("day", "quarter"))
    pool_aggs = expr("double(sum(freight_inr)) AS pool_inr"), expr(
        "sum(delivered_eaches) AS pool_eaches"
    )
    cost_pools = store(
        union_all([billed_costs, outlet_totals])
        .groupBy(*pool_key)
        .agg(*pool_aggs)
        .dropna(subset=[*pool_key, "pool_inr"])
    )
    freight_share = expr("pool_inr * delivered_eaches / pool_eaches")
    allocated = outlet_totals.join(cost_pools, pool_key, "left").withColumn(
        "freight_inr", freight_share
    )
    unallocated = cost_pools.filter("pool_eaches IS NULL").selectExpr(
        "quarter_start", "pool_inr AS freight_inr"
    )
    return (
        union_all([allocated, unallocated])
        .groupBy("outlet_id", "quarter_start")
        .agg(
            expr("coalesce(sum(delivered_eaches), 0) AS delivered_eaches"),
            expr("coalesce(sum(freight_inr), 0) AS freight_inr"),
            sum_money_or_zero("credit_inr").alias("credit_inr"),
        )
        .withColumn(
            "cost_per_each_inr",
            ratio(expr("freight_inr + credit_inr"), "delivered_eaches"),
        )
    )


def leakage_by_carrier(records: DataFrame, carriers: DataFrame) -> DataFrame:
    """Return each carrier's billed, disputed and detention amounts, leakage percentage and cost per kilometre."""
    totals = (
        get_latest_invoices(
            records,
            "carrier_id",
            "status",
            "amount_inr",
            "detention_charge_inr",
            "distance_km",
        )
        .groupBy("carrier_id")
        .agg(
            count("*").alias("invoice_count"),
            sum_money_or_zero("amount_inr").alias("billed_inr"),
            sum_money_or_zero(expr("IF(status = 'DISPUTED', amount_inr, NULL)")).alias(
                "disputed_inr"
            ),
            sum_money_or_zero("detention_charge_inr").alias("detention_inr"),
            expr(
                "sum(amount_inr) FILTER (WHERE distance_km IS NOT NULL) AS measured_inr"
            ),
            expr(
                "sum(distance_km) FILTER (WHERE amount_inr IS NOT NULL) AS measured_km"
            ),
        )
    )
    return totals.join(
        carriers.select("carrier_id", "name"), "carrier_id", "left"
    ).select(
        "carrier_id",
        "name",
        "invoice_count",
        "billed_inr",
        "disputed_inr",
        "detention_inr",
        percent(expr("disputed_inr + detention_inr"), "billed_inr").alias(
            "leakage_pct"
        ),
        ratio("measured_inr", "measured_km").alias("cost_per_km_inr"),
    )


def measure_double_counting(records: DataFrame) -> DataFrame:
    """Compare each warehouse code's raw total (as in ``billed_cost``) with the total of each invoice's latest record.

    Records without an invoice id cannot be deduplicated and are excluded from both totals.
    """
    return (
        records.filter("invoice_id IS NOT NULL")
        .groupBy("warehouse_code", "invoice_id")
        .agg(
            count("*").alias("records"),
            F.sum("amount_inr").alias("landed"),
            max_by("amount_inr", arrival_order()).alias("payable"),
        )
        .groupBy("warehouse_code")
        .agg(
            F.sum("records").alias("record_count"),
            count("*").alias("invoice_count"),
            sum_money_or_zero("landed").alias("landed_inr"),
            sum_money_or_zero("payable").alias("payable_inr"),
        )
        .withColumn(
            "inflation_pct", percent(expr("landed_inr - payable_inr"), "payable_inr")
        )
    )


def reconcile_with_deliveries(
    records: DataFrame, warehouses: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Reconcile invoices with deliveries per warehouse, route and day, flagging which sources have rows."""
    invoices = (
        get_latest_invoices(
            records, "warehouse_code", "route_code", "service_date", "amount_inr"
        )
        .join(warehouses, "warehouse_code")
        .select(
            "warehouse_id",
            regexp_extract("route_code", r"^RT([0-9]+)\z", 1)
            .try_cast("bigint")
            .alias("route_id"),
            col("service_date").alias("service_day"),
            "invoice_id",
            "amount_inr",
        )
    )
    service_day = iso_clock("planned_arrival").cast("date").alias("service_day")
    unique_deliveries = distinct_deliveries(
        deliveries, "warehouse_id", "route_id", service_day, "fuel_cost_inr"
    )
    return (
        union_all([invoices, unique_deliveries])
        .filter("route_id IS NOT NULL AND service_day IS NOT NULL")
        .groupBy("warehouse_id", "route_id", "service_day")
        .agg(
            count("invoice_id").alias("invoice_count"),
            count("delivery_id").alias("delivery_count"),
            sum_money_or_zero("amount_inr").alias("billed_inr"),
            sum_money_or_zero("fuel_cost_inr").alias("fuel_inr"),
        )
        .join(warehouses.select("warehouse_id"), "warehouse_id")
        .selectExpr(
            "*",
            """CASE WHEN delivery_count = 0 THEN 'billed_only'
                    WHEN invoice_count = 0 THEN 'delivered_only'
                    ELSE 'both' END AS outcome""",
        )
    )


def _deduplicate_invoices(records: DataFrame) -> DataFrame:
    return get_latest_invoices(records, "warehouse_code", "service_date", "amount_inr")


def _billed_by_day(invoices: DataFrame, warehouses: DataFrame) -> DataFrame:
    matched_invoices = invoices.join(warehouses, "warehouse_code")
    return matched_invoices.selectExpr(
        "warehouse_id", "service_date AS day", "amount_inr AS freight_inr"
    )
