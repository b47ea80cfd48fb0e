WITH weighed AS (
    SELECT outlet_id, warehouse_id, date_trunc('quarter', order_date)::DATE AS quarter_start,
           (SELECT sum(delivered_eaches) FROM unit_lines l WHERE l.order_id = o.order_id AND delivered_eaches > 0) AS weight,
           (SELECT sum(credit_note_value_inr) FROM returns_credit_notes r WHERE r.order_id = o.order_id) AS credit
    FROM outlet_orders o
    LEFT JOIN first_deliveries USING (order_id)
    WHERE order_date IS NOT NULL
), parts AS (
    SELECT outlet_id, quarter_start, weight, credit,
           freight_cost_inr::DOUBLE * weight / sum(weight) OVER (PARTITION BY warehouse_id, quarter_start) AS freight
    FROM weighed
    LEFT JOIN freight_per_case_by_quarter USING (warehouse_id, quarter_start)
    UNION ALL
    SELECT NULL, quarter_start, NULL, NULL, freight_cost_inr::DOUBLE
    FROM freight_per_case_by_quarter
    ANTI JOIN (FROM weighed WHERE weight > 0) USING (warehouse_id, quarter_start)
    WHERE freight_cost_inr IS NOT NULL
)
SELECT outlet_id, quarter_start, coalesce(sum(weight), 0)::BIGINT AS delivered_eaches,
       coalesce(sum(freight), 0) AS freight_inr, coalesce(sum(credit), 0)::DECIMAL(28, 2) AS credit_inr,
       (freight_inr + credit_inr) / nullif(delivered_eaches, 0) AS cost_per_each_inr
FROM parts
GROUP BY outlet_id, quarter_start
