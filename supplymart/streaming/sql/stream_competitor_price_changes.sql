WITH daily AS (
    SELECT city, listing_id, last_seen, min(price_inr) AS price
    FROM competitor_listings
    WHERE listing_id IS NOT NULL AND last_seen IS NOT NULL AND price_inr IS NOT NULL
    GROUP BY ALL
)
SELECT n.city, n.listing_id, n.last_seen AS changed_on, o.last_seen AS previous_seen, o.price AS old_price_inr,
       n.price AS new_price_inr, (100 * (n.price - o.price))::DOUBLE / nullif(o.price, 0) AS change_pct
FROM daily n
ASOF JOIN daily o ON o.city = n.city AND o.listing_id = n.listing_id AND o.last_seen < n.last_seen
WHERE n.price <> o.price
