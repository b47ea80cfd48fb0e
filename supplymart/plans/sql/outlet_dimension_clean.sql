SELECT outlet_id, outlet_code, outlet_name, city, region_id, city_clean, outlet_code LIKE 'TST%' AS is_test
FROM outlets_with_city
WHERE is_deleted = 0
