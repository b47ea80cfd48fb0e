WITH dated AS (
    SELECT *,
           (year(order_date) + (month(order_date) >= 4)::INT)::INT AS fiscal_year,
           ((month(order_date) + 8) % 12 // 3 + 1)::INT AS fiscal_quarter
    FROM live_orders
    WHERE order_date IS NOT NULL AND region_id IN (SELECT region_id FROM regions)
), placed AS (
    SELECT region_id, fiscal_year, fiscal_quarter, count(*) AS order_count FROM dated GROUP BY ALL
), filled AS (
    SELECT region_id, fiscal_year, fiscal_quarter, sum(delivered_eaches) / nullif(sum(ordered_eaches), 0) AS fill_rate_eaches
    FROM dated
    JOIN unit_lines USING (order_id)
    WHERE order_status <> 'CANCELLED'
    GROUP BY ALL
), served AS (
    SELECT region_id, fiscal_year, fiscal_quarter, count(*) AS trips,
           count(*) FILTER (delivery_status = 'DELIVERED' AND delay_minutes <= 60) / count(*) AS otif_rate
    FROM dated
    JOIN unique_deliveries USING (order_id)
    GROUP BY ALL
)
SELECT region_id, fiscal_year, fiscal_quarter, order_count, fill_rate_eaches, coalesce(trips, 0) AS deliveries, otif_rate
FROM placed
LEFT JOIN filled USING (region_id, fiscal_year, fiscal_quarter)
LEFT JOIN served USING (region_id, fiscal_year, fiscal_quarter)
