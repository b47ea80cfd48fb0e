SELECT abc_class, return_reason_code,
       count(*) AS return_count,
       sum(abs(return_qty))::BIGINT AS total_return_qty,
       sum(credit_note_value_inr)::DECIMAL(28, 2) AS total_credit_note_value_inr,
       (row_number() OVER (
           ORDER BY sum(credit_note_value_inr) DESC NULLS LAST, abc_class NULLS FIRST, return_reason_code NULLS FIRST
       ))::INT AS rank
FROM returns_credit_notes
JOIN products USING (product_id)
GROUP BY abc_class, return_reason_code
