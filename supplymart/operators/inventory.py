"""Weekly inventory snapshots: validation, expiry projection and stock checks for unallocated order lines.

``stock`` is always the output of ``get_valid_snapshots``. Arrays and windows here range over dates, so their
size is bounded by the number of distinct dates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    lag,
    lit,
    struct,
    when,
)

from supplymart.functions.numbers import (
    MONEY_SUM_TYPE,
    sum_money_or_zero,
    sums,
    sum_or_zero,
)
from supplymart.operators.levels import union_all
from supplymart.operators.orders import (
    first_delivery_by_order,
    reportable_orders,
    filter_by_order_id_range,
)
from supplymart.operators.shuffles import broadcast_if_small, skew_safe_join
from supplymart.workspace import checkpoint

NEAR_EXPIRY_DAYS = 30
SNAPSHOT_INTERVAL_DAYS = 7
DEMAND_LOOKBACK_DAYS = 28

_SNAPSHOT_KEY = ["warehouse_id", "snapshot_date"]
_COPIES_PER_BLOCK = 100_000


def validate_snapshots(
    snapshots: DataFrame, warehouses: DataFrame, products: DataFrame
) -> DataFrame:
    """Deduplicate and validate rows, adding a ``copies`` count, ``outcome`` and ``stock_value_inr`` at list price."""
    deduplicated = snapshots.groupBy(*snapshots.columns).agg(count("*").alias("copies"))
    return _with_validation_outcome(deduplicated, warehouses, products)


def get_valid_snapshots(validated: DataFrame) -> DataFrame:
    return validated.filter("outcome = 'loaded'").drop("copies", "outcome")


def get_quarantined_snapshots(validated: DataFrame) -> DataFrame:
    """Return every rejected source row with its ``outcome``. Each copy after the first is marked ``repeat``."""
    blocks = validated.filter("copies > 1").selectExpr(
        "*", f"explode(sequence(2, copies, {_COPIES_PER_BLOCK})) AS first"
    )
    copy_number = explode(
        expr(f"sequence(first, least(copies, first + {_COPIES_PER_BLOCK - 1}))")
    )
    duplicates = blocks.repartition("stock_line_id", "first").withColumns(
        {"copy": copy_number, "outcome": lit("repeat")}
    )
    invalid = validated.filter("outcome <> 'loaded'").drop("copies", "stock_value_inr")
    return invalid.union(duplicates.select(invalid.columns))


def get_latest_snapshots(
    snapshots: DataFrame, warehouses: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the valid rows of each warehouse's latest snapshot. Older rows are filtered out before deduplication."""
    valid = _with_validation_outcome(snapshots, warehouses, products).filter(
        "outcome = 'loaded'"
    )
    latest_dates = valid.groupBy("warehouse_id").agg(
        F.max("snapshot_date").alias("snapshot_date")
    )
    latest_snapshots = skew_safe_join(
        snapshots,
        broadcast_if_small(checkpoint(latest_dates)),
        _SNAPSHOT_KEY,
        "left_semi",
    )
    return get_valid_snapshots(
        validate_snapshots(latest_snapshots, warehouses, products)
    )


def summarize_snapshots(stock: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Count rows per warehouse, snapshot date and outcome.

    Loaded rows also report units, stock value and days since the previous snapshot.
    """
    previous_date = lag("snapshot_date").over(
        Window.partitionBy("warehouse_id").orderBy("snapshot_date")
    )
    loaded_summary = stock.groupBy(*_SNAPSHOT_KEY, lit("loaded").alias("outcome")).agg(
        count("*").alias("row_count"),
        *sums("on_hand_eaches"),
        sum_money_or_zero("stock_value_inr").alias("stock_value_inr"),
    )
    quarantine_summary = quarantined.groupBy(*_SNAPSHOT_KEY, "outcome").agg(
        count("*").alias("row_count")
    )
    return union_all(
        [
            loaded_summary.withColumn(
                "days_since_previous", datediff("snapshot_date", previous_date)
            ),
            quarantine_summary,
        ]
    )


def near_expiry_stock(
    snapshots: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    horizon_days: int = NEAR_EXPIRY_DAYS,
) -> DataFrame:
    """Value each warehouse's expired and near-expiry stock at list price, using its latest snapshot.

    ``snapshots`` has one row per counted batch: ``warehouse_id``, ``snapshot_date``, ``product_id``,
    ``expiry_date`` and ``on_hand_eaches``. A batch is near expiry if it expires on the snapshot date
    or up to ``horizon_days`` later. Stock without a list price is included in units but not in value.
    Warehouses without a snapshot are returned with nulls.
    """
    stock_by_expiry = (
        snapshots.join(
            products.select("product_id", "list_price_inr"), "product_id", "left"
        )
        .groupBy("warehouse_id", "snapshot_date", "expiry_date")
        .agg(
            F.sum("on_hand_eaches").alias("eaches"),
            expr("sum(on_hand_eaches * list_price_inr) AS value"),
        )
    )
    latest_dates = stock_by_expiry.groupBy("warehouse_id").agg(
        F.max("snapshot_date").alias("snapshot_date")
    )
    days_to_expiry = datediff("expiry_date", "snapshot_date")
    buckets = {
        "near_expiry": days_to_expiry.between(0, horizon_days),
        "expired": days_to_expiry < 0,
    }
    totals = (
        skew_safe_join(
            stock_by_expiry,
            latest_dates,
            ["warehouse_id", "snapshot_date"],
            "left_semi",
        )
        .groupBy("warehouse_id", "snapshot_date")
        .agg(
            sum_or_zero("eaches").alias("on_hand_eaches"),
            *(
                sum_or_zero(when(condition, col("eaches"))).alias(f"{bucket}_eaches")
                for bucket, condition in buckets.items()
            ),
            sum_money_or_zero("value").alias("stock_value_inr"),
            *(
                sum_money_or_zero(when(condition, col("value"))).alias(
                    f"{bucket}_value_inr"
                )
                for bucket, condition in buckets.items()
            ),
        )
    )
    return warehouses.select("warehouse_id").join(totals, "warehouse_id", "left")


def check_unallocated(
    lines: DataFrame,
    orders: DataFrame,
    outlets: DataFrame,
    deliveries: DataFrame,
    products: DataFrame,
    stock: DataFrame,
) -> DataFrame:
    """Check under-allocated lines of reportable orders against unexpired warehouse stock.

    Uses the warehouse's latest snapshot as of the order date. ``in_stock`` indicates an allocation issue;
    ``too_little`` and ``out_of_stock`` indicate a purchasing issue.
    """
    batches = checkpoint(
        stock.groupBy(*_SNAPSHOT_KEY, "product_id", "expiry_date").agg(
            *sums("on_hand_eaches")
        )
    )
    snapshot_dates = batches.groupBy("warehouse_id").agg(
        collect_set("snapshot_date").alias("counted_on")
    )
    product_batches = batches.groupBy(*_SNAPSHOT_KEY, "product_id").agg(
        collect_list(struct("expiry_date", "on_hand_eaches")).alias("batches")
    )
    orders_with_warehouse = reportable_orders(orders, outlets).join(
        first_delivery_by_order(deliveries), "order_id", "left"
    )
    orders_with_snapshot = skew_safe_join(
        orders_with_warehouse, snapshot_dates, "warehouse_id", "left"
    ).selectExpr(
        "order_id",
        "order_date",
        "warehouse_id",
        "array_max(filter(counted_on, day -> day <= order_date)) AS snapshot_date",
    )
    unallocated = expr("ordered_eaches - allocated_eaches")
    underallocated_lines = lines.filter(unallocated > 0).withColumn(
        "unallocated_eaches", unallocated
    )
    flagged_lines = underallocated_lines.join(
        products.selectExpr("product_id", "true AS is_known"), "product_id", "left"
    )
    unexpired_sql = "filter(coalesce(batches, array()), it -> (it.expiry_date < order_date) IS NOT TRUE)"
    usable_eaches_sql = (
        f"aggregate({unexpired_sql}, 0L, (total, it) -> total + it.on_hand_eaches)"
    )
    return skew_safe_join(
        skew_safe_join(flagged_lines, orders_with_snapshot, "order_id"),
        product_batches,
        [*_SNAPSHOT_KEY, "product_id"],
        "left",
    ).selectExpr(
        "order_line_id",
        "warehouse_id",
        "product_id",
        "unallocated_eaches",
        "snapshot_date",
        f"IF(is_known AND snapshot_date IS NOT NULL, {usable_eaches_sql}, NULL) AS usable_eaches",
        """CASE WHEN usable_eaches IS NULL THEN 'unknown' WHEN usable_eaches = 0 THEN 'out_of_stock'
                WHEN usable_eaches < ordered_eaches THEN 'too_little' ELSE 'in_stock' END AS verdict""",
    )


def project_expiry(
    latest_stock: DataFrame,
    lines: DataFrame,
    orders: DataFrame,
    deliveries: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Project the units that will expire unsold, per warehouse, product and expiry date in ``get_latest_snapshots``.

    Assumes demand continues at its rate over the ``DEMAND_LOOKBACK_DAYS`` up to the snapshot and consumes stock
    first-expired, first-out (FEFO). The cumulative loss at any date is then the largest excess so far of cumulative
    expiring stock over cumulative demand, so a running maximum replaces a day-by-day simulation.
    """
    perishable_stock = latest_stock.filter(
        "expiry_date IS NOT NULL AND on_hand_eaches > 0"
    )
    batches = checkpoint(
        perishable_stock.groupBy(
            "warehouse_id", "product_id", "expiry_date", "snapshot_date"
        ).agg(*sums("on_hand_eaches"))
    )
    snapshot_dates = batches.select(_SNAPSHOT_KEY).distinct()
    recent_orders = orders.filter(
        col("order_date")
        > snapshot_dates.agg(
            date_sub(F.min("snapshot_date"), DEMAND_LOOKBACK_DAYS)
        ).scalar()
    )
    shipped_orders = recent_orders.join(
        first_delivery_by_order(filter_by_order_id_range(deliveries, recent_orders)),
        "order_id",
    )
    lookback_orders = skew_safe_join(
        shipped_orders, snapshot_dates, "warehouse_id"
    ).filter(
        datediff("snapshot_date", "order_date").between(0, DEMAND_LOOKBACK_DAYS - 1)
    )
    delivered_lines = skew_safe_join(
        filter_by_order_id_range(lines, recent_orders).filter("delivered_eaches > 0"),
        lookback_orders,
        "order_id",
    )
    recent_demand = delivered_lines.groupBy("warehouse_id", "product_id").agg(
        F.sum("delivered_eaches").alias("recent_eaches")
    )

    expiry_window = Window.partitionBy("warehouse_id", "product_id").orderBy(
        "expiry_date"
    )
    projected_demand = expr(
        f"greatest(datediff(expiry_date, snapshot_date), 0) * recent_eaches div {DEMAND_LOOKBACK_DAYS}"
    )
    return (
        batches.join(recent_demand, ["warehouse_id", "product_id"], "left")
        .fillna(0, ["recent_eaches"])
        .withColumn(
            "excess",
            greatest(
                F.sum("on_hand_eaches").over(expiry_window) - projected_demand, lit(0)
            ),
        )
        .withColumn("lost", F.max("excess").over(expiry_window))
        .withColumn(
            "unsold_eaches", col("lost") - lag("lost", 1, 0).over(expiry_window)
        )
        .join(products.select("product_id", "list_price_inr"), "product_id")
        .selectExpr(
            *batches.columns,
            "recent_eaches",
            "unsold_eaches",
            f"CAST(unsold_eaches * list_price_inr AS {MONEY_SUM_TYPE}) AS loss_inr",
        )
    )


def _with_validation_outcome(
    snapshots: DataFrame, warehouses: DataFrame, products: DataFrame
) -> DataFrame:
    return (
        snapshots.join(
            warehouses.selectExpr("warehouse_id", "true AS has_warehouse"),
            "warehouse_id",
            "left",
        )
        .join(
            products.selectExpr("product_id", "list_price_inr", "true AS has_product"),
            "product_id",
            "left",
        )
        .selectExpr(
            *snapshots.columns,
            """CASE WHEN has_warehouse IS NULL THEN 'unknown_warehouse' WHEN snapshot_date IS NULL THEN 'no_date'
                    WHEN has_product IS NULL THEN 'unknown_product' WHEN on_hand_eaches >= 0 THEN 'loaded'
                    ELSE 'bad_quantity' END AS outcome""",
            f"CAST(on_hand_eaches * list_price_inr AS {MONEY_SUM_TYPE}) AS stock_value_inr",
        )
    )
