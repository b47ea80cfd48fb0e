WITH billed AS (
    SELECT warehouse_code, sum(amount_inr)::DECIMAL(28, 2) AS total_freight_cost_inr,
           sum(detention_charge_inr)::DECIMAL(28, 2) AS total_detention_inr, count(*) AS invoice_count
    FROM freight_invoice_ingest
    GROUP BY warehouse_code
)
SELECT warehouse_id, warehouse_code, warehouse_name, total_freight_cost_inr, total_detention_inr, invoice_count,
       total_delivered_eaches,
       total_freight_cost_inr::DOUBLE / nullif(total_delivered_eaches, 0) AS freight_cost_per_delivered_each_inr
FROM warehouses
LEFT JOIN billed USING (warehouse_code)
LEFT JOIN fuel_proxy_by_warehouse USING (warehouse_id)
