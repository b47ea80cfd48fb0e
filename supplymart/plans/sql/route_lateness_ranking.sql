SELECT route_id,
       count(*) AS total_deliveries,
       count(*) FILTER (delay_minutes > 120) AS late_over_2hr_count,
       late_over_2hr_count / total_deliveries AS pct_late_over_2hr,
       10 * late_over_2hr_count > total_deliveries AS over_bar,
       row_number() OVER (ORDER BY pct_late_over_2hr DESC, route_id NULLS FIRST) AS rank
FROM deliveries
GROUP BY route_id
HAVING count(*) >= 10
