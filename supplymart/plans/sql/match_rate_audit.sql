WITH reasons AS (
    SELECT DISTINCT title_raw, pack_size_raw, match_reason AS reason FROM listing_product_match
)
SELECT coalesce(reason, 'all') AS match_reason, count(*) AS listings, count(matched_product_id) AS matched,
       count(*) FILTER (mrp_mismatch_flag) AS mrp_mismatches,
       100 * count(*) / (SELECT nullif(count(*), 0) FROM competitor_listings) AS share_pct,
       100 * count(matched_product_id) / nullif(count(*), 0) AS match_rate_pct
FROM matched_sightings s
JOIN reasons r ON r.title_raw IS NOT DISTINCT FROM s.title_raw AND r.pack_size_raw IS NOT DISTINCT FROM s.pack_size_raw
GROUP BY ROLLUP (reason)
