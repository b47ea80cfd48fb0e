SELECT order_id, warehouse_id, route_id
FROM deliveries
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivery_id) = 1
