SELECT city, our_category AS category, count(*) AS listings, count(DISTINCT matched_product_id) AS product_count,
       count(*) FILTER (price_gap_pct < 0) AS below_mrp, avg(price_gap_pct) AS mean_gap_pct, median(price_gap_pct) AS median_gap_pct
FROM matched_sightings
WHERE NOT mrp_mismatch_flag AND price_gap_pct IS NOT NULL AND last_seen BETWEEN DATE '2026-06-24' AND DATE '2026-06-30'
GROUP BY city, our_category
