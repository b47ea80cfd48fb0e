-- Every stock row with the first outcome that applies to it.
SELECT s.*, p.list_price_inr, p.is_chilled,
       CASE WHEN row_number() OVER (PARTITION BY stock_line_id) > 1 THEN 'repeat'
            WHEN w.warehouse_id IS NULL THEN 'unknown_warehouse'
            WHEN snapshot_date IS NULL THEN 'no_date'
            WHEN p.product_id IS NULL THEN 'unknown_product'
            WHEN on_hand_eaches IS NULL OR on_hand_eaches < 0 THEN 'bad_quantity'
            ELSE 'loaded' END AS outcome
FROM inventory_snapshots s
LEFT JOIN warehouses w ON w.warehouse_id = s.warehouse_id
LEFT JOIN products p ON p.product_id = s.product_id
