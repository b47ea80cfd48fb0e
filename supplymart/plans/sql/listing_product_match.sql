WITH routed AS (
    SELECT *, CASE WHEN brand IS NULL OR pack_value IS NULL THEN 'no_brand_or_pack_parsed'
                   WHEN candidates IS NULL THEN 'no_candidate_brand_pack_combo'
                   WHEN candidates = 1 THEN 'unique_brand_pack_match'
                   ELSE format('fuzzy_tiebreak_among_{}_candidates', candidates) END AS reason
    FROM matched_sightings
)
SELECT listing_id, city, last_seen, title_raw, pack_size_raw, matched_product_id,
       sku_code AS matched_sku_code, product_name AS matched_product_name, printf('%.3f', score)::DOUBLE AS match_score,
       CASE WHEN score < 0.45::DOUBLE THEN format('below_threshold_0.45 ({})', reason) ELSE reason END AS match_reason
FROM routed
