SELECT credit_note_id, order_id, product_id, return_qty, abs(return_qty) AS return_qty_abs, credit_note_value_inr
FROM returns_credit_notes
