SELECT warehouse_id, date_trunc('month', order_date)::DATE AS month,
       sum(l.ordered_eaches)::BIGINT AS ordered_eaches,
       sum(greatest(l.ordered_eaches - delivered_eaches, 0))::BIGINT AS short_eaches,
       sum(greatest(l.ordered_eaches - greatest(allocated_eaches, delivered_eaches), 0))::BIGINT AS unallocated_eaches,
       sum(greatest(least(l.ordered_eaches, allocated_eaches) - delivered_eaches, 0))::BIGINT AS lost_after_picking_eaches,
       unallocated_eaches / nullif(short_eaches, 0) AS unallocated_share
FROM counted_lines l
JOIN first_deliveries USING (order_id)
WHERE order_date IS NOT NULL AND l.ordered_eaches + allocated_eaches + delivered_eaches IS NOT NULL
GROUP BY 1, 2
