SELECT product_id, sum(line_value_inr)::DECIMAL(28, 2) AS total_order_value_inr
FROM order_lines
WHERE product_id IS NOT NULL
GROUP BY product_id
