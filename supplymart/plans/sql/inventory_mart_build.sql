SELECT warehouse_id, snapshot_date, outcome, count(*) AS row_count,
       IF(outcome = 'loaded', sum(on_hand_eaches), NULL)::BIGINT AS on_hand_eaches,
       IF(outcome = 'loaded', coalesce(sum(s.on_hand_eaches * list_price_inr), 0), NULL)::DECIMAL(28,2) AS stock_value_inr,
       IF(outcome = 'loaded',
          snapshot_date - lag(snapshot_date) OVER (PARTITION BY warehouse_id, outcome ORDER BY snapshot_date),
          NULL)::INT AS days_since_previous
FROM judged_stock s
GROUP BY warehouse_id, snapshot_date, outcome
