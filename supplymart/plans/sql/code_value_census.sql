WITH cells AS (
    SELECT 'order_lines.qty_uom' AS field, qty_uom AS value FROM order_lines
    UNION ALL SELECT 'outlet_orders.order_status', order_status FROM outlet_orders
    UNION ALL SELECT 'outlet_orders.source_system', source_system FROM outlet_orders
    UNION ALL SELECT 'deliveries.telematics_vendor', telematics_vendor FROM deliveries
    UNION ALL SELECT 'deliveries.delivery_status', delivery_status FROM deliveries
    UNION ALL SELECT 'returns_credit_notes.return_reason_code', return_reason_code FROM returns_credit_notes
    UNION ALL SELECT 'outlets.city', city FROM outlets
    UNION ALL SELECT 'products.brand', brand FROM products
    UNION ALL SELECT 'regions.region_name', region_name FROM regions
)
SELECT field, value, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY field) AS share,
       (row_number() OVER (PARTITION BY field ORDER BY value NULLS LAST))::INT AS position
FROM cells
GROUP BY field, value
QUALIFY value IS NOT NULL
