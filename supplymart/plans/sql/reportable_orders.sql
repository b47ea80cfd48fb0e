SELECT order_id, outlet_id, region_id, order_date, order_status, order_value_gross_inr
FROM live_orders
WHERE order_status <> 'CANCELLED'
