CREATE OR REPLACE VIEW freight_cost_real_by_warehouse
COMMENT 'Billed freight per delivered each. Every landed invoice counts, and a side that is missing stays null' AS
WITH billed AS (
    SELECT warehouse_code, CAST(sum(amount_inr) AS DECIMAL(28, 2)) AS total_freight_cost_inr,
        CAST(sum(detention_charge_inr) AS DECIMAL(28, 2)) AS total_detention_inr, count(*) AS invoice_count
    FROM fact_freight_invoices
    GROUP BY warehouse_code
), trips AS (
    SELECT order_id, warehouse_id, count(*) AS delivery_rows FROM fact_deliveries_clean GROUP BY order_id, warehouse_id
), delivered AS (
    SELECT warehouse_id, sum(delivered_eaches * delivery_rows) AS total_delivered_eaches
    FROM trips JOIN order_totals USING (order_id)
    GROUP BY warehouse_id
)
SELECT warehouse_id, warehouse_code, warehouse_name, total_freight_cost_inr, total_detention_inr, invoice_count,
    total_delivered_eaches,
    try_divide(double(total_freight_cost_inr), total_delivered_eaches) AS freight_cost_per_delivered_each_inr
FROM warehouses LEFT JOIN billed USING (warehouse_code) LEFT JOIN delivered USING (warehouse_id);
