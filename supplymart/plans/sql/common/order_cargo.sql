SELECT order_id, max(CASE WHEN is_chilled = 1 THEN 1 ELSE 0 END) AS has_chilled_item
FROM order_lines
JOIN products USING (product_id)
GROUP BY order_id
