SELECT 'fill_rate_by_outlet' AS metric, 'all' AS period, outlet_id AS member_id, NULL::VARCHAR AS abc_class,
       NULL::VARCHAR AS return_reason_code, fill_rate_eaches AS value
FROM fill_rate_by_outlet
UNION ALL
SELECT 'fill_rate_by_outlet', 'last_month', outlet_id, NULL, NULL, sum(delivered_eaches) / nullif(sum(ordered_eaches), 0)
FROM counted_lines
WHERE order_date >= DATE '2026-06-01' AND order_date < DATE '2026-07-01'
GROUP BY outlet_id
UNION ALL
SELECT 'otif_by_region', 'all', region_id, NULL, NULL, otif_rate_60min_grace FROM otif_by_region
UNION ALL
SELECT 'route_lateness_ranking', 'all', route_id, NULL, NULL, pct_late_over_2hr FROM route_lateness_ranking
UNION ALL
SELECT 'cold_chain_excursions', 'all', has_chilled_item, NULL, NULL, excursions_per_100 FROM cold_chain_excursions
UNION ALL
SELECT 'fuel_proxy_by_warehouse', 'all', warehouse_id, NULL, NULL, total_fuel_cost_inr FROM fuel_proxy_by_warehouse
UNION ALL
SELECT 'freight_mart_build', 'all', warehouse_id, NULL, NULL, freight_cost_per_delivered_each_inr FROM freight_mart_build
UNION ALL
SELECT 'returns_by_class_and_reason', 'all', NULL, abc_class, return_reason_code, total_credit_note_value_inr
FROM returns_by_class_and_reason
