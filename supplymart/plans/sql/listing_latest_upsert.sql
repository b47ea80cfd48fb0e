SELECT city, listing_id, min(last_seen) OVER (PARTITION BY city, listing_id) AS first_seen, last_seen, price_inr, availability,
       last_seen < DATE '2026-06-24' AS is_stale
FROM competitor_listings
WHERE listing_id IS NOT NULL AND last_seen IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, listing_id ORDER BY last_seen DESC, price_inr NULLS LAST, availability NULLS LAST) = 1
