WITH labelled AS (
    SELECT 'all' AS period, * FROM counted_lines
    UNION ALL
    SELECT 'last_month', * FROM counted_lines WHERE order_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
), totals AS (
    SELECT period, outlet_code, outlet_name, city, region_id,
           sum(ordered_eaches)::BIGINT AS total_ordered_eaches,
           sum(delivered_eaches) / sum(ordered_eaches) AS fill_rate_eaches
    FROM labelled
    GROUP BY ALL
    HAVING sum(ordered_eaches) > 0
)
SELECT period,
       row_number() OVER (
           PARTITION BY period
           ORDER BY fill_rate_eaches NULLS FIRST, outlet_code, outlet_name NULLS FIRST, city NULLS FIRST, region_id NULLS FIRST
       ) AS rank,
       * EXCLUDE (period)
FROM totals
