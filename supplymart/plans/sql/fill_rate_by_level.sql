SELECT CASE WHEN grouping(region_id) = 0 THEN 'region'
            WHEN grouping(warehouse_id) = 0 THEN 'warehouse'
            WHEN grouping(route_id) = 0 THEN 'route'
            WHEN grouping(outlet_id) = 0 THEN 'outlet'
            ELSE 'network' END AS level,
       coalesce(region_id, warehouse_id, route_id, outlet_id) AS member_id,
       sum(l.ordered_eaches)::BIGINT AS ordered_eaches,
       sum(l.delivered_eaches)::BIGINT AS delivered_eaches,
       sum(l.delivered_eaches) / nullif(sum(l.ordered_eaches), 0) AS fill_rate_eaches,
       sum(delivered_cases) / nullif(sum(ordered_cases), 0) AS fill_rate_cases
FROM counted_lines l
LEFT JOIN first_deliveries USING (order_id)
GROUP BY GROUPING SETS ((), (region_id), (warehouse_id), (route_id), (outlet_id))
HAVING count(*) > 0
