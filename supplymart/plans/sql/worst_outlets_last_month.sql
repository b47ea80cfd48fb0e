WITH totals AS (
    SELECT outlet_code, outlet_name, city, sum(ordered_eaches)::BIGINT AS ordered, sum(delivered_eaches)::BIGINT AS delivered
    FROM counted_lines
    WHERE order_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
    GROUP BY ALL
    HAVING sum(ordered_eaches) > 0
), divided AS (
    SELECT *, 1000 * delivered // ordered AS tenths, 2 * (1000 * delivered % ordered) AS twice_rest FROM totals
)
SELECT (row_number() OVER (
           ORDER BY delivered / ordered NULLS FIRST, outlet_code, outlet_name NULLS FIRST, city NULLS FIRST
       ))::INT AS rank,
       outlet_code, outlet_name, city, ordered AS total_ordered_eaches,
       (tenths + (twice_rest > ordered OR (twice_rest = ordered AND tenths % 2 = 1))::INT) / 10 AS fill_rate_pct
FROM divided
QUALIFY rank <= 5
