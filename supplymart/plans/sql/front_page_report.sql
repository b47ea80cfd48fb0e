WITH pages(period, since, n) AS (
    VALUES ('last_month', DATE '2026-06-01', 5), ('quarter', DATE '2026-04-01', 10), ('all', NULL, 50)
), kept_lines AS (
    SELECT * FROM pages JOIN counted_lines ON since IS NULL OR order_date BETWEEN since AND DATE '2026-06-30'
), kept_deliveries AS (
    SELECT period, d.*
    FROM deliveries d
    LEFT JOIN outlet_orders USING (order_id)
    JOIN pages ON since IS NULL OR order_date BETWEEN since AND DATE '2026-06-30'
), routes AS (
    SELECT period, 10 * count(*) FILTER (delay_minutes > 120) > count(*) AS is_late
    FROM kept_deliveries GROUP BY period, route_id HAVING count(*) >= 10
), figures(label, scale, unit) AS (
    VALUES ('OTIF (60-min grace)', 1000, '%'), ('Fill Rate (eaches)', 1000, '%'),
           ('Cold Chain Excursions', 1000, ' / 100'), ('Routes >2hr Late (>10% of deliveries)', 100, '%')
), sides(period, label, part, whole) AS (
    SELECT period, 'OTIF (60-min grace)',
           count(*) FILTER (delivery_status = 'DELIVERED' AND delay_minutes <= 60), count(DISTINCT delivery_id)
    FROM kept_deliveries JOIN live_orders USING (order_id) JOIN regions USING (region_id) GROUP BY period
    UNION ALL
    SELECT period, 'Fill Rate (eaches)', sum(delivered_eaches), sum(ordered_eaches) FROM kept_lines GROUP BY period
    UNION ALL
    SELECT period, 'Cold Chain Excursions', sum(temperature_excursion_flag), count(*)
    FROM kept_deliveries
    WHERE order_id IN (SELECT order_id FROM order_lines JOIN products USING (product_id) WHERE is_chilled = 1)
    GROUP BY period
    UNION ALL
    SELECT period, 'Routes >2hr Late (>10% of deliveries)', sum(is_late::INT), count(*) FROM routes GROUP BY period
), worst AS (
    SELECT period, outlet_code, outlet_name, city, sum(delivered_eaches) AS part, sum(ordered_eaches) AS whole,
           row_number() OVER (
               PARTITION BY period
               ORDER BY part / whole NULLS FIRST, outlet_code, outlet_name NULLS FIRST, city NULLS FIRST
           ) AS rank
    FROM kept_lines GROUP BY period, n, outlet_code, outlet_name, city HAVING whole > 0 QUALIFY rank <= n
), quotients AS (
    SELECT period, 0 AS rank, label, scale, unit, scale * part AS part, nullif(whole, 0) AS whole
    FROM pages CROSS JOIN figures LEFT JOIN sides USING (period, label)
    UNION ALL
    SELECT period, rank, 'Fill Rate %', 1000, '', 1000 * part, whole FROM worst
), rounded AS (
    SELECT *, part // whole + (2 * (part % whole) + part // whole % 2 > whole)::INT AS digits FROM quotients
)
SELECT period, rank::INT AS rank, label,
       IF(scale = 100, digits::VARCHAR, (digits // 10) || '.' || (digits % 10)) || unit AS shown
FROM rounded
UNION ALL
SELECT period, rank::INT, unnest(['Outlet Code', 'Outlet', 'City', 'Ordered (eaches)']),
       unnest([outlet_code, outlet_name, city, whole::VARCHAR])
FROM worst
