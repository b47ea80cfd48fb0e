SELECT order_id, source_system, order_value_gross_inr, count(order_line_id) AS line_count,
       coalesce(sum(line_value_inr), 0)::DECIMAL(28, 2) AS lines_value_inr,
       (order_value_gross_inr - lines_value_inr)::DECIMAL(28, 2) AS difference_inr
FROM outlet_orders
LEFT JOIN order_lines USING (order_id)
GROUP BY order_id, source_system, order_value_gross_inr
HAVING abs(order_value_gross_inr - coalesce(sum(line_value_inr), 0)) >= 1
