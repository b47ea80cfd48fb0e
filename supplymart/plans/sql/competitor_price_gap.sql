SELECT listing_id, city, last_seen, matched_product_id, price_inr, mrp_inr, our_mrp_inr,
       (100 * abs(mrp_inr - our_mrp_inr))::DOUBLE / nullif(our_mrp_inr, 0) AS mrp_diff_pct, mrp_mismatch_flag,
       (price_inr - our_mrp_inr)::DECIMAL(18, 2) AS price_gap_inr, price_gap_pct
FROM matched_sightings
WHERE matched_product_id IS NOT NULL
