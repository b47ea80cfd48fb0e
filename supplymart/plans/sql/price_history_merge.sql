WITH repriced AS (
    SELECT product_id, mrp_inr, list_price_inr
    FROM products p
    WHERE mrp_inr IS NOT NULL AND list_price_inr IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM product_price_history h
        WHERE h.product_id = p.product_id AND h.effective_to IS NULL AND h.mrp_inr = p.mrp_inr AND h.list_price_inr = p.list_price_inr
    )
)
SELECT product_id, price_history_id AS source_window_id, mrp_inr, list_price_inr, effective_from,
       CASE WHEN closes THEN DATE '2026-06-30' ELSE effective_to END AS effective_to,
       CASE WHEN closes THEN 'closed' ELSE 'kept' END AS action
FROM (SELECT *, effective_to IS NULL AND product_id IN (SELECT product_id FROM repriced) AS closes FROM product_price_history)
UNION ALL
SELECT product_id, NULL, mrp_inr, list_price_inr, DATE '2026-07-01', NULL, 'added' FROM repriced
