WITH windows AS (
    SELECT *, coalesce(effective_to, DATE '9999-12-31') AS last_day,
           product_id IS NULL OR effective_from IS NULL OR coalesce(effective_to < effective_from, false) AS is_invalid
    FROM product_price_history
), reached AS (
    SELECT *, max(last_day) OVER (
                  PARTITION BY product_id ORDER BY effective_from, price_history_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
              ) AS reach
    FROM windows
    WHERE NOT is_invalid
), faults AS (
    SELECT price_history_id, product_id, 'overlap' AS fault, effective_from AS fault_from, least(reach, last_day) AS fault_end
    FROM reached WHERE effective_from <= reach
    UNION ALL
    SELECT price_history_id, product_id, 'gap', reach + 1, effective_from - 1 FROM reached WHERE effective_from - reach > 1
    UNION ALL
    SELECT price_history_id, product_id, 'invalid', NULL, NULL FROM windows WHERE is_invalid
)
SELECT price_history_id, product_id, fault, fault_from, nullif(fault_end, DATE '9999-12-31') AS fault_to,
       (SELECT count(*) FROM order_lines l JOIN outlet_orders USING (order_id)
        WHERE l.product_id = f.product_id AND order_date BETWEEN fault_from AND fault_end) AS affected_lines
FROM faults f
