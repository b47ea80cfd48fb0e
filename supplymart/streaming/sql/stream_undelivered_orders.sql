SELECT order_id, outlet_id, order_status, recorded_at + INTERVAL 96 HOURS AS due_at
FROM outlet_orders o
WHERE order_status <> 'CANCELLED' AND NOT EXISTS (
    SELECT 1 FROM deliveries d
    WHERE d.order_id = o.order_id AND delivery_status IN ('DELIVERED', 'PARTIAL') AND d.recorded_at <= o.recorded_at + INTERVAL 96 HOURS
)
