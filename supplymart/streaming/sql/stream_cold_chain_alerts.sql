SELECT delivery_id, order_id, warehouse_id, route_id, recorded_at, count(*) AS chilled_lines,
       sum(line_value_inr)::DECIMAL(28, 2) AS value_at_risk_inr
FROM unique_deliveries
JOIN order_lines USING (order_id)
JOIN products USING (product_id)
WHERE temperature_excursion_flag = 1 AND is_chilled = 1
GROUP BY ALL
