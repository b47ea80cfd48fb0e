WITH best_sellers AS (
    SELECT lowest_observed_price_mumbai_inr IS NULL AS unpriced,
           EXISTS (FROM competitor_price_gap WHERE city = 'mumbai' AND matched_product_id = product_id) AS listed
    FROM price_gap_mart_build
)
SELECT (SELECT count(*) FROM competitor_price_gap) AS matched_listings,
       (SELECT count(*) FROM competitor_price_gap WHERE mrp_mismatch_flag) AS mrp_mismatches,
       count(*) AS top_products,
       count(*) FILTER (unpriced) AS unpriced_top_products,
       count(*) FILTER (unpriced AND NOT listed) AS unlisted_top_products,
       count(*) FILTER (unpriced AND listed) AS rejected_top_products,
       NOT EXISTS (FROM competitor_price_gap WHERE mrp_mismatch_flag) AS passed
FROM best_sellers
