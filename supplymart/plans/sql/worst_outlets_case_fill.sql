WITH rates AS (
    SELECT outlet_id, outlet_code, sum(l.ordered_cases) AS ordered_cases,
           sum(delivered_cases) / nullif(sum(l.ordered_cases), 0) AS fill_rate_cases,
           sum(delivered_eaches) / nullif(sum(ordered_eaches), 0) AS fill_rate_eaches
    FROM counted_lines l
    WHERE order_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30' AND outlet_status IS DISTINCT FROM 'CLOSED'
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY round(fill_rate_cases, 9), outlet_id))::INT AS rank, *
FROM rates
WHERE fill_rate_cases IS NOT NULL
QUALIFY rank <= 5
