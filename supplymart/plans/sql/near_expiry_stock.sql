WITH valued AS (
    SELECT *, on_hand_eaches * list_price_inr AS worth, expiry_date - snapshot_date BETWEEN 0 AND 30 AS near,
           expiry_date < snapshot_date AS expired
    FROM latest_stock
), figures AS (
    SELECT warehouse_id, snapshot_date, sum(on_hand_eaches)::BIGINT AS on_hand_eaches,
           coalesce(sum(on_hand_eaches) FILTER (near), 0)::BIGINT AS near_expiry_eaches,
           coalesce(sum(on_hand_eaches) FILTER (expired), 0)::BIGINT AS expired_eaches,
           coalesce(sum(worth), 0)::DECIMAL(28,2) AS stock_value_inr,
           coalesce(sum(worth) FILTER (near), 0)::DECIMAL(28,2) AS near_expiry_value_inr,
           coalesce(sum(worth) FILTER (expired), 0)::DECIMAL(28,2) AS expired_value_inr
    FROM valued
    GROUP BY ALL
)
SELECT warehouse_id, figures.* EXCLUDE (warehouse_id) FROM warehouses LEFT JOIN figures USING (warehouse_id)
