SELECT fetch_id, position, listing_id, l.city, price_inr IS NULL AS price_missing, card_html,
       row_number() OVER (ORDER BY fetch_id, position) <= 5 AS in_sample
FROM listing_mart_build l
JOIN page_cards USING (fetch_id, position)
WHERE price_inr IS NULL OR listing_id IN (SELECT listing_id FROM listing_mart_build WHERE price_inr IS NULL)
