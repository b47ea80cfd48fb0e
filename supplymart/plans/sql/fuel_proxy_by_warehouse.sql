WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_line_id) AS line_no FROM unit_lines
)
SELECT warehouse_id,
       count(DISTINCT delivery_id) AS total_deliveries,
       sum(fuel_cost_inr)::DECIMAL(28, 2) AS total_fuel_cost_inr,
       (sum(fuel_cost_inr) FILTER (line_no = 1))::DECIMAL(28, 2) AS fuel_cost_once_inr,
       sum(delivered_eaches)::BIGINT AS total_delivered_eaches,
       sum(fuel_cost_inr)::DOUBLE / nullif(sum(delivered_eaches), 0) AS fuel_cost_per_each_inr
FROM deliveries
JOIN numbered USING (order_id)
GROUP BY warehouse_id
