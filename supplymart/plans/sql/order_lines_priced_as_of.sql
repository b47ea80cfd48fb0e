SELECT l.order_line_id, l.order_id, l.product_id, o.order_date, h.price_history_id,
       h.mrp_inr AS mrp_as_of_order, h.list_price_inr AS list_price_as_of_order, h.effective_from, h.effective_to
FROM order_lines l
JOIN outlet_orders o ON o.order_id = l.order_id
LEFT JOIN product_price_history h
       ON h.product_id = l.product_id
      AND o.order_date BETWEEN h.effective_from AND coalesce(h.effective_to, DATE 'infinity')
