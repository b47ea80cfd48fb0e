WITH uses(link, id, is_known) AS (
    SELECT 'outlets.region_id', region_id, region_id IN (SELECT region_id FROM regions) FROM outlets
    UNION ALL SELECT 'outlet_orders.outlet_id', outlet_id, outlet_id IN (SELECT outlet_id FROM outlets) FROM outlet_orders
    UNION ALL SELECT 'order_lines.order_id', order_id, order_id IN (SELECT order_id FROM outlet_orders) FROM order_lines
    UNION ALL SELECT 'order_lines.product_id', product_id, product_id IN (SELECT product_id FROM products) FROM order_lines
    UNION ALL SELECT 'deliveries.order_id', order_id, order_id IN (SELECT order_id FROM outlet_orders) FROM deliveries
    UNION ALL SELECT 'deliveries.warehouse_id', warehouse_id, warehouse_id IN (SELECT warehouse_id FROM warehouses) FROM deliveries
    UNION ALL SELECT 'returns_credit_notes.order_id', order_id, order_id IN (SELECT order_id FROM outlet_orders) FROM returns_credit_notes
    UNION ALL SELECT 'returns_credit_notes.product_id', product_id, product_id IN (SELECT product_id FROM products) FROM returns_credit_notes
    UNION ALL SELECT 'product_price_history.product_id', product_id, product_id IN (SELECT product_id FROM products) FROM product_price_history
)
SELECT link, count(*) AS row_count, count(*) - count(id) AS null_rows, count(id) FILTER (NOT is_known) AS orphan_rows,
       count(DISTINCT id) FILTER (NOT is_known) AS orphan_keys, null_rows + orphan_rows = 0 AS passed
FROM uses
GROUP BY link
