WITH cells AS (
    SELECT 'regions' AS table_name, to_json(t) AS item FROM regions t
    UNION ALL SELECT 'warehouses', to_json(t) FROM warehouses t
    UNION ALL SELECT 'outlets', to_json(t) FROM outlets t
    UNION ALL SELECT 'products', to_json(t) FROM products t
    UNION ALL SELECT 'product_price_history', to_json(t) FROM product_price_history t
    UNION ALL SELECT 'outlet_orders', to_json(t) FROM outlet_orders t
    UNION ALL SELECT 'order_lines', to_json(t) FROM order_lines t
    UNION ALL SELECT 'deliveries', to_json(t) FROM deliveries t
    UNION ALL SELECT 'returns_credit_notes', to_json(t) FROM returns_credit_notes t
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count, count(DISTINCT value) = count(*) AS is_key
FROM (SELECT table_name, unnest(json_keys(item)) AS column_name, unnest(json_extract_string(item, '$.*')) AS value FROM cells)
GROUP BY ALL
