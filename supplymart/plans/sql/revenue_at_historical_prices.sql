WITH priced AS (
    SELECT order_line_id, price_history_id, list_price_as_of_order
    FROM order_lines_priced_as_of
    QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY effective_from DESC, price_history_id DESC) = 1
)
SELECT date_trunc('month', order_date)::DATE AS month, category,
       count(*) AS line_count,
       count(*) - count(price_history_id) AS unpriced_lines,
       coalesce(sum(delivered_eaches * list_price_as_of_order), 0)::DECIMAL(28, 2) AS value_as_of_inr,
       coalesce(sum(delivered_eaches * list_price_inr), 0)::DECIMAL(28, 2) AS value_today_inr
FROM counted_lines
JOIN products USING (product_id)
JOIN priced USING (order_line_id)
WHERE order_date IS NOT NULL
GROUP BY ALL
