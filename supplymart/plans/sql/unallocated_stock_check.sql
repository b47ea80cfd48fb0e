WITH stock AS (
    SELECT * FROM judged_stock WHERE outcome = 'loaded'
), short AS (
    SELECT order_line_id, d.warehouse_id, product_id, order_date, ordered_eaches,
           ordered_eaches - allocated_eaches AS unallocated_eaches,
           (SELECT max(snapshot_date) FROM (SELECT DISTINCT warehouse_id, snapshot_date FROM stock) s
            WHERE s.warehouse_id = d.warehouse_id AND s.snapshot_date <= order_date) AS snapshot_date
    FROM counted_lines LEFT JOIN first_deliveries d USING (order_id)
    WHERE ordered_eaches > allocated_eaches
), usable AS (
    SELECT order_line_id, sum(on_hand_eaches) AS eaches
    FROM short JOIN stock USING (warehouse_id, snapshot_date, product_id)
    WHERE expiry_date IS NULL OR expiry_date >= order_date
    GROUP BY order_line_id
)
SELECT order_line_id, warehouse_id, product_id, unallocated_eaches, snapshot_date,
       IF(snapshot_date IS NOT NULL AND is_known, coalesce(eaches, 0), NULL)::BIGINT
           AS usable_eaches,
       CASE WHEN usable_eaches IS NULL THEN 'unknown' WHEN usable_eaches = 0 THEN 'out_of_stock'
            WHEN usable_eaches < ordered_eaches THEN 'too_little' ELSE 'in_stock' END AS verdict
FROM short
LEFT JOIN usable USING (order_line_id)
LEFT JOIN (SELECT product_id, true AS is_known FROM products) USING (product_id)
