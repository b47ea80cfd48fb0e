WITH filled AS (
    SELECT order_id, count(*) = count(*) FILTER (delivered_qty >= ordered_qty) AS is_filled
    FROM order_lines
    GROUP BY order_id
)
SELECT CASE WHEN grouping(region_id) = 0 THEN 'region'
            WHEN grouping(warehouse_id) = 0 THEN 'warehouse'
            WHEN grouping(route_id) = 0 THEN 'route'
            ELSE 'outlet' END AS level,
       coalesce(region_id, warehouse_id, route_id, outlet_id) AS member_id,
       count(*) AS deliveries,
       count(*) FILTER (delivery_status = 'DELIVERED' AND delay_minutes <= 60) AS otif_count,
       count(*) FILTER (delivery_status = 'DELIVERED' AND delay_minutes <= 60 AND is_filled) AS full_quantity_count,
       otif_count / count(*) AS otif_rate,
       full_quantity_count / count(*) AS full_quantity_rate
FROM unique_deliveries
JOIN live_orders USING (order_id)
LEFT JOIN filled USING (order_id)
GROUP BY GROUPING SETS ((region_id), (warehouse_id), (route_id), (outlet_id))
