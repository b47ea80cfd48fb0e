SELECT 'dim_outlets' AS table_name, count(*) AS row_count, count(city_clean) AS derived_count FROM outlet_dimension_clean
UNION ALL SELECT 'fact_order_lines_clean', count(*), count(ordered_eaches) FROM order_lines_in_eaches
UNION ALL SELECT 'fact_orders_clean', count(*), count(created_at_parsed) FROM order_times_parsed
UNION ALL SELECT 'fact_deliveries_clean', count(*), count(actual_arrival_parsed) FROM delivery_times_parsed
UNION ALL SELECT 'fact_returns_clean', count(*), count(return_qty) FROM returns_credit_notes
UNION ALL SELECT 'fact_order_lines_priced', count(*), count(price_history_id) FROM order_lines_priced_as_of
UNION ALL SELECT 'regions', count(*), NULL FROM regions
UNION ALL SELECT 'warehouses', count(*), NULL FROM warehouses
UNION ALL SELECT 'products', count(*), NULL FROM products
UNION ALL SELECT 'order_lines', count(*), NULL FROM order_lines
