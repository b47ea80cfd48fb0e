SELECT outlet_id, outlet_code, outlet_name, city, region_id,
       sum(ordered_eaches)::BIGINT AS total_ordered_eaches,
       sum(delivered_eaches)::BIGINT AS total_delivered_eaches,
       sum(delivered_eaches) / nullif(sum(ordered_eaches), 0) AS fill_rate_eaches
FROM counted_lines
GROUP BY ALL
