WITH billed AS (
    SELECT warehouse_id, date_trunc('quarter', service_date)::DATE AS quarter_start, sum(amount_inr) AS amount
    FROM last_billing_records
    JOIN warehouses USING (warehouse_code)
    WHERE service_date IS NOT NULL
    GROUP BY ALL
), delivered AS (
    SELECT warehouse_id, date_trunc('quarter', order_date)::DATE AS quarter_start, sum(delivered_cases) AS cases
    FROM unit_lines
    JOIN outlet_orders USING (order_id)
    JOIN first_deliveries USING (order_id)
    JOIN warehouses USING (warehouse_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT warehouse_id, quarter_start, amount::DECIMAL(28, 2) AS freight_cost_inr, cases AS delivered_cases,
       amount::DOUBLE / nullif(cases, 0) AS cost_per_case_inr
FROM billed
FULL JOIN delivered USING (warehouse_id, quarter_start)
