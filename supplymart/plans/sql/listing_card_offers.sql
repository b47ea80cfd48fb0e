SELECT fetch_id, position,
       try_cast(replace(regexp_extract(details[2], 'MRP[\s\pZ]*₹[\s\pZ]*(\d[\d,]*(\.\d+)?)', 1), ',', '') AS DECIMAL(18, 2)) AS mrp_inr,
       CASE WHEN details[2] ILIKE '%unavailable%' THEN 'OUT_OF_STOCK' WHEN details[2] ILIKE '%in stock%' THEN 'IN_STOCK' END AS availability,
       try_cast(regexp_extract(details[2], 'rated\s*([\d.]+)\s*\((\d+)\)', 1) AS DOUBLE) AS rating,
       try_cast(regexp_extract(details[2], 'rated\s*([\d.]+)\s*\((\d+)\)', 2) AS BIGINT) AS rating_count,
       try_cast(regexp_extract(details[3], '\d{4}-\d\d-\d\d') AS DATE) AS last_seen
FROM page_cards
