WITH doubtful AS (
    SELECT title_raw, pack_size_raw, mrp_inr, title_clean, pack_value, pack_uom, matched_product_id, our_mrp_inr,
           count(*) AS listing_rows
    FROM matched_sightings
    WHERE mrp_mismatch_flag
    GROUP BY ALL
), choices AS (
    SELECT s.*, p.mrp_inr FROM listing_candidate_scores s JOIN products p USING (product_id)
    WHERE score >= 0.45::DOUBLE AND p.mrp_inr > 0
)
SELECT title_raw, pack_size_raw, d.mrp_inr, listing_rows, matched_product_id, our_mrp_inr,
       c.product_id AS alternative_product_id, c.score AS alternative_score
FROM doubtful d
LEFT JOIN choices c
       ON c.title_clean = d.title_clean AND c.pack_value = d.pack_value AND c.pack_uom = d.pack_uom
      AND c.product_id <> d.matched_product_id AND 10 * abs(d.mrp_inr - c.mrp_inr) <= c.mrp_inr
QUALIFY row_number() OVER (PARTITION BY title_raw, pack_size_raw, d.mrp_inr ORDER BY c.score DESC, c.product_id) = 1
