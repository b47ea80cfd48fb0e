WITH claims AS (
    SELECT *, EXISTS (SELECT 1 FROM deliveries d WHERE d.order_id = r.order_id AND temperature_excursion_flag = 1) AS confirmed
    FROM returns_credit_notes r
    WHERE return_reason_code = 'COLD_CHAIN'
)
SELECT warehouse_id, date_trunc('month', return_date)::DATE AS month,
       count(*) AS return_count,
       count(*) FILTER (confirmed) AS confirmed_count,
       coalesce(sum(credit_note_value_inr), 0)::DECIMAL(28, 2) AS credit_value_inr,
       coalesce(sum(credit_note_value_inr) FILTER (confirmed), 0)::DECIMAL(28, 2) AS confirmed_credit_inr
FROM claims
LEFT JOIN first_deliveries USING (order_id)
GROUP BY ALL
