SELECT region_id, region_name,
       count(DISTINCT delivery_id) AS total_deliveries,
       count(*) FILTER (delivery_status = 'DELIVERED' AND delay_minutes <= 60) AS otif_count_60min_grace,
       otif_count_60min_grace / total_deliveries AS otif_rate_60min_grace,
       count(*) FILTER (delivery_status = 'DELIVERED' AND delay_minutes <= 0) / total_deliveries AS otif_rate_strict,
       (row_number() OVER (ORDER BY otif_rate_60min_grace, region_id))::INT AS rank
FROM deliveries
JOIN live_orders USING (order_id)
JOIN regions USING (region_id)
GROUP BY region_id, region_name
