SELECT outlet_id, product_id, outlet_code, sku_code, discontinued_date,
       count(DISTINCT order_id) AS order_count, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       sum(line_value_inr)::DECIMAL(28, 2) AS line_value_inr
FROM counted_lines
JOIN products USING (product_id)
WHERE order_date > discontinued_date
GROUP BY ALL
