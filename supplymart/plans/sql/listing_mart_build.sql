SELECT fetch_id, position, listing_id, city, title_raw, retailer, pack_size_raw, category, price_inr, mrp_inr,
       availability, rating, rating_count, last_seen, product_url
FROM page_cards
JOIN listing_card_identity USING (fetch_id, position)
JOIN listing_card_prices USING (fetch_id, position)
JOIN listing_card_offers USING (fetch_id, position)
JOIN robots_url_check USING (url)
WHERE allowed
