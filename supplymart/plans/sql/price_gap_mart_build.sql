WITH cheapest AS (
    SELECT matched_product_id AS product_id, min(price_inr) AS lowest
    FROM competitor_price_gap
    WHERE city = 'mumbai' AND NOT mrp_mismatch_flag
    GROUP BY matched_product_id
)
SELECT rank, product_id, total_order_value_inr, sku_code, product_name, mrp_inr,
       lowest AS lowest_observed_price_mumbai_inr,
       (lowest - mrp_inr)::DECIMAL(18, 2) AS price_gap_inr,
       (100 * (lowest - mrp_inr))::DOUBLE / nullif(mrp_inr, 0) AS price_gap_pct
FROM top_skus_by_value
LEFT JOIN products USING (product_id)
LEFT JOIN cheapest USING (product_id)
