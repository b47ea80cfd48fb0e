SELECT order_line_id, order_id, product_id, qty_uom, ordered_eaches, allocated_eaches, delivered_eaches
FROM unit_lines
