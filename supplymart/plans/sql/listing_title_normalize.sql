WITH cleaned AS (
    SELECT title_raw, pack_size_raw,
           (coalesce(title_raw, ''))
               .regexp_replace('\bPack of \d+\b', '', 'gi')
               .regexp_replace('\bCombo\b', '', 'gi')
               .regexp_replace('\(New\)', '', 'gi')
               .regexp_replace('\|[\s\pZ]*Best Before \d+M', '', 'gi')
               .regexp_replace('-[\s\pZ]*Family Pack', '', 'gi')
               .regexp_replace('[\s\pZ]+', ' ', 'g')
               .trim() AS title_clean,
           regexp_extract(pack_size_raw, '(?i)^[\s\pZ]*([\d.]+)[\s\pZ]*(g|ml|kg|l)\b', ['amount', 'unit']) AS pack
    FROM (SELECT DISTINCT title_raw, pack_size_raw FROM competitor_listings)
)
SELECT title_raw, pack_size_raw, title_clean,
       (SELECT arg_max(known, length(known)) FROM (SELECT DISTINCT upper(brand) AS known FROM products)
        WHERE starts_with(upper(title_clean), known)) AS brand,
       try_cast(pack.amount AS DOUBLE) AS pack_value,
       CASE WHEN pack_value IS NOT NULL THEN upper(pack.unit) END AS pack_uom
FROM cleaned
