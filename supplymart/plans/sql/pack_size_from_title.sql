WITH wordings AS (
    SELECT title_raw, pack_size_raw, count(*) AS listing_rows,
           '(?i)(\d+\.?\d*|\.\d+)[\s\pZ]*(g|ml|kg|l)' AS size_shape,
           regexp_extract_all(pack_size_raw, '^[\s\pZ]*([\d.]+[\s\pZ]*[\pL_][\pL\pN_]*)', 1) AS field_words,
           regexp_extract_all(title_raw, '(?i)[\d.]+[\s\pZ]*(?:g|ml|kg|l)[\pL\pN_]?') AS title_words
    FROM competitor_listings
    GROUP BY title_raw, pack_size_raw
), sized AS (
    SELECT *, [word FOR word IN field_words IF regexp_full_match(word, size_shape)][1] AS in_field,
           [word FOR word IN title_words IF regexp_full_match(word, size_shape)][-1] AS in_title
    FROM wordings
)
SELECT title_raw, pack_size_raw, listing_rows,
       regexp_extract(coalesce(in_field, in_title), '[\d.]+')::DOUBLE AS pack_value,
       upper(regexp_extract(coalesce(in_field, in_title), '\pL+')) AS pack_uom,
       CASE WHEN in_field IS NOT NULL THEN 'field' WHEN in_title IS NOT NULL THEN 'title' ELSE 'none' END AS pack_source
FROM sized
