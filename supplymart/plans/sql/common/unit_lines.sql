SELECT * EXCLUDE (per_unit, per_case),
       ordered_qty * per_unit AS ordered_eaches,
       allocated_qty * per_unit AS allocated_eaches,
       delivered_qty * per_unit AS delivered_eaches,
       ordered_qty / per_case AS ordered_cases,
       delivered_qty / per_case AS delivered_cases
FROM (
    SELECT *,
           CASE qty_uom WHEN 'EACH' THEN 1 WHEN 'CASE' THEN case_pack_at_order END AS per_unit,
           CASE qty_uom WHEN 'CASE' THEN 1 WHEN 'EACH' THEN nullif(case_pack_at_order, 0) END AS per_case
    FROM order_lines
)
