WITH split AS (
    SELECT *, [trim(part) FOR part IN string_split(details[1], CASE WHEN contains(details[1], ' . ') THEN ' . ' ELSE '·' END)] AS parts
    FROM page_cards
)
SELECT fetch_id, position,
       regexp_extract_all(card, '^<[^>]*data-listing-id=["'']([^"'']*)', 1)[1] AS listing_id,
       regexp_replace(regexp_extract_all(card, '(?s)<a\b[^>]*>\s*(<strong>.*?</strong>)', 1)[1], '[\s\pZ]*<[^>]*>[\s\pZ]*', '', 'g') AS title_raw,
       regexp_extract_all(regexp_extract(card, '<a\b[^>]*>'), 'href="([^"]*)"', 1)[1] AS product_url,
       CASE WHEN len(parts) >= 3 THEN parts[1] END AS retailer,
       CASE WHEN len(parts) >= 3 THEN parts[2] END AS pack_size_raw,
       CASE WHEN len(parts) >= 3 THEN parts[3] END AS category
FROM split
