SELECT date_trunc('month', order_date)::DATE AS month,
       CASE WHEN o.order_id IS NULL THEN 'no_order'
            WHEN order_status IS NULL THEN 'no_status'
            WHEN order_status = 'CANCELLED' THEN 'cancelled'
            WHEN u.outlet_id IS NULL THEN 'no_outlet'
            WHEN is_deleted IS DISTINCT FROM 0 THEN 'deleted_outlet'
            WHEN outlet_code IS NULL THEN 'no_outlet_code'
            WHEN outlet_code LIKE 'TST%' THEN 'test_outlet'
            WHEN l.ordered_eaches IS NULL AND l.delivered_eaches IS NULL THEN 'no_eaches'
            ELSE 'reported' END AS outcome,
       count(*) AS line_count,
       coalesce(sum(l.line_value_inr), 0)::DECIMAL(28,2) AS line_value_inr,
       coalesce(sum(l.ordered_eaches), 0)::BIGINT AS ordered_eaches,
       coalesce(sum(l.delivered_eaches), 0)::BIGINT AS delivered_eaches
FROM unit_lines l
LEFT JOIN outlet_orders o ON o.order_id = l.order_id
LEFT JOIN outlets u ON u.outlet_id = o.outlet_id
GROUP BY 1, 2
