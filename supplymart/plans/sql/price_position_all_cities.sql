SELECT city, matched_product_id AS product_id, count(*) AS observations, min(price_inr) AS lowest_price_inr,
       first(retailer ORDER BY price_inr, retailer NULLS LAST) AS retailer, our_mrp_inr,
       first(price_gap_pct ORDER BY price_inr) AS price_gap_pct, total_order_value_inr
FROM matched_sightings
LEFT JOIN product_order_values v ON v.product_id = matched_product_id
WHERE matched_product_id IS NOT NULL AND NOT mrp_mismatch_flag AND price_inr IS NOT NULL
GROUP BY city, matched_product_id, our_mrp_inr, total_order_value_inr
