WITH best AS (
    SELECT *, count(*) OVER (PARTITION BY title_clean, pack_value, pack_uom) AS candidates
    FROM listing_candidate_scores
    QUALIFY candidate_rank = 1
)
SELECT l.*, t.title_clean, t.brand, t.pack_value, t.pack_uom, b.score, b.candidates,
       p.product_id AS matched_product_id, p.sku_code, p.product_name, p.mrp_inr AS our_mrp_inr, p.category AS our_category,
       coalesce(10 * abs(l.mrp_inr - p.mrp_inr) > p.mrp_inr, false) AS mrp_mismatch_flag,
       (100 * (l.price_inr - p.mrp_inr))::DOUBLE / nullif(p.mrp_inr, 0) AS price_gap_pct
FROM competitor_listings l
JOIN listing_title_normalize t
  ON t.title_raw IS NOT DISTINCT FROM l.title_raw AND t.pack_size_raw IS NOT DISTINCT FROM l.pack_size_raw
LEFT JOIN best b ON b.title_clean = t.title_clean AND b.pack_value = t.pack_value AND b.pack_uom = t.pack_uom
LEFT JOIN products p ON p.product_id = CASE WHEN b.score >= 0.45::DOUBLE THEN b.product_id END
