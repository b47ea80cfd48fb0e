SELECT *
FROM judged_stock
WHERE outcome = 'loaded'
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY warehouse_id)
