WITH keyed AS (
    SELECT 'name_city' AS kind, [outlet_name, city_clean] AS shared, * FROM outlets_with_city
    WHERE outlet_name <> '' AND city_clean <> ''
    UNION ALL
    SELECT 'gst', [gst_number], * FROM outlets_with_city WHERE gst_number <> ''
)
SELECT kind, min(outlet_id) AS first_outlet_id, count(*) AS outlet_count,
       count(DISTINCT nullif(gst_number, '')) AS distinct_gst,
       count(DISTINCT nullif(phone, '')) AS distinct_phones,
       count(DISTINCT (latitude, longitude)) FILTER (latitude IS NOT NULL AND longitude IS NOT NULL) AS distinct_places,
       count(*) FILTER (outlet_code LIKE 'TST%') AS test_outlets
FROM keyed
GROUP BY kind, shared
HAVING count(*) > 1
