WITH cells AS (
    SELECT region_id, date_trunc('week', order_date)::DATE AS monday, category,
           sum(ordered_eaches) AS ordered, sum(delivered_eaches) AS delivered
    FROM counted_lines
    LEFT JOIN products USING (product_id)
    WHERE order_date IS NOT NULL AND region_id IS NOT NULL AND ordered_eaches IS NOT NULL AND delivered_eaches IS NOT NULL
    GROUP BY ALL
), weeks AS (
    SELECT region_id, monday, sum(ordered) AS ordered, sum(delivered) AS delivered
    FROM cells
    GROUP BY ALL
)
SELECT w.region_id, w.monday AS week_start, c.category,
       sum((c.ordered - c.delivered) / CASE WHEN c.monday = b.monday THEN b.ordered ELSE -w.ordered END) AS contribution,
       any_value(w.delivered / w.ordered - b.delivered / b.ordered) AS region_change
FROM weeks w
JOIN weeks b ON b.region_id = w.region_id AND b.monday = w.monday - 7
JOIN cells c ON c.region_id = w.region_id AND c.monday IN (w.monday, b.monday)
WHERE w.ordered > 0 AND b.ordered > 0
GROUP BY ALL
