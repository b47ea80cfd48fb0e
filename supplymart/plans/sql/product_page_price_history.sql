WITH table_rows AS (
    SELECT fetch_id, city, regexp_extract(path, '\d+') AS listing_id, generate_subscripts(found, 1) AS row_no,
           regexp_extract_all(replace(unnest(found), '&#8377;', '₹'), '(?s)<td\b[^>]*>\s*(.*?)\s*</td>', 1) AS cells
    FROM (SELECT *, regexp_extract_all(html, '(?s)<tr\b.*?</tr>') AS found FROM located_pages)
    WHERE http_status = 200 AND regexp_full_match(path, '/product/\d+\.html')
), dated AS (
    SELECT *, try_cast(regexp_extract(cells[1], '^\d{4}-\d\d-\d\d$') AS DATE) AS observed_on FROM table_rows WHERE len(cells) = 2
)
SELECT fetch_id, (row_number() OVER (PARTITION BY fetch_id ORDER BY row_no))::INT AS position, listing_id, city, observed_on,
       try_cast(regexp_extract(replace(cells[2], ',', ''), '\d+(\.\d+)?') AS DECIMAL(18, 2)) AS price_inr
FROM dated
WHERE observed_on IS NOT NULL
