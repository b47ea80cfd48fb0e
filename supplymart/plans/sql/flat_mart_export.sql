SELECT delivery_id, order_id, fuel_cost_inr,
       strftime(d.planned_arrival_parsed, '%Y-%m-%d %H:%M:%S') AS planned_arrival_parsed,
       strftime(d.actual_arrival_parsed, '%Y-%m-%d %H:%M:%S') AS actual_arrival_parsed,
       strftime(d.recorded_at, '%Y-%m-%d %H:%M:%S') AS recorded_at,
       coalesce(strftime(d.planned_arrival_parsed, '%Y-%m'), 'unknown') AS export_month
FROM timed_deliveries d
