WITH tagged AS (
    SELECT coalesce(strftime(order_date, '%Y-%m'), 'unknown') AS order_month,
           has_chilled_item = 1 AS chilled, temperature_excursion_flag AS flag
    FROM deliveries
    JOIN order_cargo USING (order_id)
    LEFT JOIN outlet_orders USING (order_id)
)
SELECT coalesce(order_month, 'all') AS month,
       count(*) FILTER (chilled) AS chilled_deliveries,
       count(*) FILTER (NOT chilled) AS non_chilled_deliveries,
       100 * sum(flag) FILTER (chilled) / chilled_deliveries AS chilled_per_100,
       100 * sum(flag) FILTER (NOT chilled) / non_chilled_deliveries AS non_chilled_per_100
FROM tagged
GROUP BY ROLLUP (order_month)
