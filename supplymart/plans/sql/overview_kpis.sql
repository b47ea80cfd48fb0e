SELECT (SELECT sum(otif_count_60min_grace) / nullif(sum(total_deliveries), 0) FROM otif_by_region) AS otif_rate,
       (SELECT sum(delivered_eaches) / nullif(sum(ordered_eaches), 0) FROM counted_lines) AS fill_rate_eaches,
       (SELECT excursions_per_100 FROM cold_chain_excursions WHERE has_chilled_item = 1) AS excursions_per_100_chilled,
       (SELECT 100 * avg(over_bar::INT) FROM route_lateness_ranking) AS pct_routes_late
