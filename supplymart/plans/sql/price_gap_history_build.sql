WITH sites AS (
    SELECT fetch_id, site FROM located_pages JOIN robots_url_check USING (url) WHERE allowed
), observed AS (
    SELECT site, listing_id, observed_on, city, price_inr
    FROM product_page_price_history
    JOIN sites USING (fetch_id)
    WHERE price_inr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site, listing_id, observed_on ORDER BY fetch_id DESC, position DESC) = 1
), competitor_listings AS (
    -- The last cards take the place of the sightings, with their site as the city, which matching hands through.
    SELECT * REPLACE (site AS city)
    FROM listing_mart_build
    JOIN sites USING (fetch_id)
    QUALIFY row_number() OVER (PARTITION BY site, listing_id ORDER BY fetch_id DESC, position DESC) = 1
), matches AS (
    SELECT city AS site, listing_id, matched_product_id, mrp_mismatch_flag FROM {competitor_price_gap}
)
SELECT site, listing_id, observed_on, city, price_inr, matched_product_id, mrp_mismatch_flag, mrp_inr AS our_mrp_inr,
       (100 * (price_inr - mrp_inr))::DOUBLE / nullif(mrp_inr, 0) AS price_gap_pct
FROM observed
LEFT JOIN matches USING (site, listing_id)
LEFT JOIN product_price_history
  ON product_id = matched_product_id AND observed_on BETWEEN effective_from AND coalesce(effective_to, observed_on)
QUALIFY row_number() OVER (PARTITION BY site, listing_id, observed_on ORDER BY effective_from DESC, price_history_id DESC) = 1
