SELECT outlet_id, product_id, count(*) AS short_lines, (sum(count(*)) OVER ())::BIGINT AS total_short_lines
FROM order_lines
JOIN outlet_orders USING (order_id)
WHERE product_id IS NOT NULL AND outlet_id IS NOT NULL AND delivered_qty < ordered_qty AND order_status <> 'CANCELLED'
GROUP BY outlet_id, product_id
QUALIFY short_lines >= 0.00015::DOUBLE * total_short_lines
