WITH readings AS (
    SELECT temperature_excursion_flag AS flag,
           CASE WHEN has_chilled_item = 1 THEN 'chilled' ELSE 'other' END AS cargo,
           telematics_vendor AS vendor,
           temp_monitoring AS monitoring,
           CASE WHEN delay_minutes > 120 THEN 'late' WHEN delay_minutes <= 120 THEN 'not_late' END AS lateness
    FROM unique_deliveries
    LEFT JOIN order_cargo USING (order_id)
    LEFT JOIN warehouses USING (warehouse_id)
    WHERE temperature_excursion_flag IN (0, 1)
)
SELECT factor, value, count(*) AS deliveries, sum(flag)::BIGINT AS excursions, 100 * avg(flag) AS per_100,
       avg(flag) / (SELECT nullif(avg(flag), 0) FROM readings) AS lift
FROM readings UNPIVOT INCLUDE NULLS (value FOR factor IN (cargo, vendor, monitoring, lateness))
GROUP BY factor, value
