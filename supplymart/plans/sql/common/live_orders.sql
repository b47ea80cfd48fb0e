-- Orders of undeleted outlets that are not test accounts, cancelled ones included.
SELECT o.*, u.outlet_code, u.outlet_name, u.city_clean AS city, u.region_id, u.status AS outlet_status
FROM outlet_orders o
JOIN outlets_with_city u USING (outlet_id)
WHERE u.is_deleted = 0 AND u.outlet_code NOT LIKE 'TST%'
