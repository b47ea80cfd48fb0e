WITH claims AS (
    SELECT order_id, product_id, count(*) AS note_rows, coalesce(sum(credit_note_value_inr), 0) AS credit
    FROM returns_credit_notes
    GROUP BY ALL
), valued AS (
    SELECT order_id, product_id, (line_value_inr::DECIMAL(28, 2) * 100)::HUGEINT * delivered_qty AS scaled,
           CASE WHEN ordered_qty > 0 THEN sign(scaled) * ((2 * abs(scaled) + ordered_qty) // (2 * ordered_qty)) END AS paise
    FROM order_lines
), dispatch AS (
    SELECT order_id, product_id, count(*) AS line_count, count(paise) AS valued_count,
           sum(paise)::DECIMAL(28, 0) * 0.01 AS dispatched
    FROM valued
    GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN recorded_at IS NULL THEN 'no_order'
                   WHEN line_count IS NULL THEN 'not_ordered'
                   WHEN valued_count < line_count THEN 'unvalued'
                   WHEN credit - dispatched >= 1 THEN 'over_credited'
                   ELSE 'covered' END AS verdict
    FROM claims
    LEFT JOIN outlet_orders USING (order_id)
    LEFT JOIN dispatch USING (order_id, product_id)
)
SELECT order_id, product_id, note_rows, credit::DECIMAL(28, 2) AS credit_inr,
       IF(verdict IN ('over_credited', 'covered'), dispatched, NULL)::DECIMAL(28, 2) AS dispatched_inr, verdict,
       IF(verdict = 'over_credited', credit - dispatched, NULL)::DECIMAL(28, 2) AS excess_inr
FROM judged
