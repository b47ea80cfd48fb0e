SELECT has_chilled_item, count(*) AS total_deliveries,
       sum(temperature_excursion_flag)::BIGINT AS excursion_count,
       100 * sum(temperature_excursion_flag) / count(*) AS excursions_per_100
FROM deliveries
JOIN order_cargo USING (order_id)
GROUP BY has_chilled_item
