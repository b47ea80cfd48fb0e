SELECT order_date, region_id,
       count(*) AS order_count,
       coalesce(sum(order_value_gross_inr), 0)::DECIMAL(28, 2) AS gross_value_inr,
       coalesce(sum(short), 0)::BIGINT AS short_eaches,
       sum(trips)::BIGINT AS deliveries,
       sum(late)::BIGINT AS late_deliveries,
       sum(flagged)::BIGINT AS excursions,
       coalesce(sum(credit), 0)::DECIMAL(28, 2) AS credit_value_inr
FROM (
    SELECT *,
           (SELECT sum(ordered_eaches - delivered_eaches) FROM unit_lines l
            WHERE l.order_id = o.order_id AND ordered_eaches > delivered_eaches) AS short,
           (SELECT count(*) FROM unique_deliveries d WHERE d.order_id = o.order_id) AS trips,
           (SELECT count(*) FROM unique_deliveries d WHERE d.order_id = o.order_id AND delay_minutes > 120) AS late,
           (SELECT count(*) FROM unique_deliveries d WHERE d.order_id = o.order_id AND temperature_excursion_flag = 1) AS flagged,
           (SELECT sum(credit_note_value_inr) FROM returns_credit_notes r WHERE r.order_id = o.order_id) AS credit
    FROM live_orders o
    WHERE order_status <> 'CANCELLED' AND order_date IS NOT NULL
)
GROUP BY ALL
