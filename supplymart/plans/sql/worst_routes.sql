SELECT r.rank::INT AS rank, route_id, total_deliveries, late_over_2hr_count, pct_late_over_2hr
FROM route_lateness_ranking r
WHERE r.rank <= 20
