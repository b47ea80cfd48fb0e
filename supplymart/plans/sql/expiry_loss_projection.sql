-- Batches are sold off one after another, each up to the demand of its last day that earlier ones have not met.
WITH RECURSIVE batches AS (
    SELECT warehouse_id, product_id, expiry_date, snapshot_date, sum(on_hand_eaches)::BIGINT AS on_hand_eaches,
           row_number() OVER (PARTITION BY warehouse_id, product_id ORDER BY expiry_date) AS turn
    FROM latest_stock
    WHERE expiry_date IS NOT NULL AND on_hand_eaches > 0
    GROUP BY warehouse_id, product_id, expiry_date, snapshot_date
), pace AS (
    SELECT warehouse_id, product_id, sum(delivered_eaches)::BIGINT AS eaches
    FROM unit_lines
    JOIN outlet_orders USING (order_id)
    JOIN first_deliveries USING (order_id)
    JOIN (SELECT DISTINCT warehouse_id, snapshot_date FROM batches) USING (warehouse_id)
    WHERE delivered_eaches > 0 AND order_date BETWEEN snapshot_date - 27 AND snapshot_date
    GROUP BY ALL
), paced AS (
    SELECT *, coalesce(eaches, 0) AS recent_eaches,
           greatest(expiry_date - snapshot_date, 0) * recent_eaches // 28 AS demand
    FROM batches LEFT JOIN pace USING (warehouse_id, product_id)
), selling(warehouse_id, product_id, turn, sold_before, sold_after) AS (
    SELECT warehouse_id, product_id, 0::BIGINT, 0::BIGINT, 0::BIGINT FROM paced WHERE turn = 1
    UNION ALL
    SELECT p.warehouse_id, p.product_id, p.turn, sold_after, least(sold_after + on_hand_eaches, demand)
    FROM selling s JOIN paced p ON (p.warehouse_id, p.product_id, p.turn) = (s.warehouse_id, s.product_id, s.turn + 1)
)
SELECT warehouse_id, product_id, expiry_date, snapshot_date, on_hand_eaches, recent_eaches,
       on_hand_eaches - (sold_after - sold_before) AS unsold_eaches,
       (unsold_eaches * list_price_inr)::DECIMAL(28,2) AS loss_inr
FROM paced JOIN selling USING (warehouse_id, product_id, turn) JOIN products USING (product_id)
