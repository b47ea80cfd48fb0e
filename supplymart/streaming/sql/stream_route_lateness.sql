SELECT route_id, date_trunc('week', planned_arrival_parsed)::DATE AS week_start, count(*) AS deliveries,
       count(*) FILTER (delay_minutes > 120) AS late_over_2hr_count,
       count(*) FILTER (delivery_status = 'DELIVERED' AND delay_minutes <= 60) AS otif_count,
       max(delay_minutes) AS max_delay_minutes
FROM (SELECT DISTINCT * FROM timed_deliveries)
WHERE route_id IS NOT NULL AND planned_arrival_parsed IS NOT NULL
GROUP BY ALL
