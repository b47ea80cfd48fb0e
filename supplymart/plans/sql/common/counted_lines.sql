SELECT *
FROM unit_lines
JOIN live_orders USING (order_id)
WHERE order_status <> 'CANCELLED'
