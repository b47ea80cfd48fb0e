SELECT (row_number() OVER (ORDER BY total_order_value_inr DESC NULLS LAST, product_id))::INT AS rank, *
FROM product_order_values
QUALIFY rank <= 20
