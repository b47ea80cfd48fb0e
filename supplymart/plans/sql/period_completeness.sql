WITH days AS (
    SELECT order_date, isodow(order_date)::INT AS weekday, count(order_id) AS order_count
    FROM (SELECT DATE '2026-04-01' + n::INT AS order_date FROM range(91) offsets(n))
    LEFT JOIN outlet_orders USING (order_date)
    GROUP BY order_date
)
SELECT *, avg(order_count) OVER (PARTITION BY weekday) AS weekday_mean, order_count < weekday_mean / 2 AS is_low
FROM days
