WITH scoped AS (
    SELECT 'All' AS scope, * FROM fill_rate_by_outlet
    UNION ALL
    SELECT region_id::VARCHAR, * FROM fill_rate_by_outlet WHERE region_id IN (SELECT region_id FROM regions)
)
SELECT scope, (row_number() OVER (PARTITION BY scope ORDER BY fill_rate_eaches, outlet_id))::INT AS rank,
       outlet_id, outlet_code, fill_rate_eaches
FROM scoped
WHERE fill_rate_eaches IS NOT NULL
QUALIFY rank <= 10
