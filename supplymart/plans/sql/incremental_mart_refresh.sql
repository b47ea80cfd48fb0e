SELECT outlet_id, date_trunc('month', order_date)::DATE AS month,
       sum(l.ordered_eaches)::BIGINT AS ordered_eaches, sum(l.delivered_eaches)::BIGINT AS delivered_eaches,
       sum(l.delivered_eaches) / nullif(sum(l.ordered_eaches), 0) AS fill_rate_eaches,
       max(CASE WHEN recorded_at < DATE '2026-06-01' THEN 1 WHEN recorded_at < DATE '2026-07-01' THEN 2 ELSE 3 END) AS last_load
FROM counted_lines l
WHERE order_date IS NOT NULL
GROUP BY ALL
