SELECT delivery_id, order_id, warehouse_id, route_id, temperature_excursion_flag, has_chilled_item
FROM deliveries
JOIN order_cargo USING (order_id)
