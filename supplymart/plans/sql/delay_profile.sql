SELECT CASE WHEN grouping(region_id) = 0 THEN 'region' ELSE 'network' END AS level, region_id,
       count(*) AS delivery_rows, count(delay_minutes) AS timed_rows, avg(delay_minutes) AS mean_delay_minutes
FROM deliveries
JOIN live_orders USING (order_id)
GROUP BY ROLLUP (region_id)
