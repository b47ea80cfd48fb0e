WITH dispatched AS (
    SELECT category, sum(line_value_inr::DOUBLE * delivered_qty / ordered_qty) AS amount
    FROM order_lines
    JOIN outlet_orders USING (order_id)
    JOIN products USING (product_id)
    WHERE ordered_qty > 0 AND order_status <> 'CANCELLED'
    GROUP BY category
), credited AS (
    SELECT category, return_reason_code AS reason, coalesce(sum(credit_note_value_inr), 0) AS amount
    FROM returns_credit_notes
    JOIN products USING (product_id)
    GROUP BY ALL
), totals AS (
    SELECT category,
           coalesce((SELECT amount FROM dispatched d WHERE d.category IS NOT DISTINCT FROM p.category), 0) AS dispatch,
           coalesce((SELECT sum(amount) FROM credited c WHERE c.category IS NOT DISTINCT FROM p.category), 0) AS credit,
           (SELECT first(reason ORDER BY amount DESC, reason) FROM credited c
            WHERE c.category IS NOT DISTINCT FROM p.category AND reason IS NOT NULL) AS leading_reason
    FROM (SELECT DISTINCT category FROM products) p
)
SELECT category, dispatch AS dispatch_value_inr, credit::DECIMAL(28, 2) AS credit_value_inr,
       100 * credit / nullif(dispatch, 0) AS returns_pct, leading_reason
FROM totals
