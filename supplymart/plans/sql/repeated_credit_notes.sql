WITH once AS (
    SELECT credit_note_id, count(*) AS versions, coalesce(sum(credit_note_value_inr), 0) AS credit
    FROM (SELECT DISTINCT * FROM returns_credit_notes)
    GROUP BY credit_note_id
)
SELECT credit_note_id, count(*) AS row_count, versions,
       (coalesce(sum(credit_note_value_inr), 0) - credit)::DECIMAL(28, 2) AS surplus_credit_inr
FROM returns_credit_notes
JOIN once USING (credit_note_id)
GROUP BY credit_note_id, versions, credit
HAVING count(*) > 1
