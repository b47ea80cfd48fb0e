SELECT order_date, region_id, count(*) AS line_count,
       sum(l.ordered_eaches)::BIGINT AS ordered_eaches, sum(l.delivered_eaches)::BIGINT AS delivered_eaches,
       sum(l.delivered_eaches) / nullif(sum(l.ordered_eaches), 0) AS fill_rate_eaches
FROM counted_lines l
WHERE order_date IS NOT NULL
GROUP BY ALL
