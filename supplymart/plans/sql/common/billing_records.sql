SELECT response_id, fetched_at, position::INT AS position,
       record ->> 'invoice_id' AS invoice_id,
       record ->> 'carrier_id' AS carrier_id,
       record ->> 'warehouse_code' AS warehouse_code,
       record ->> 'route_code' AS route_code,
       try_strptime(record ->> 'invoice_date', '%Y-%m-%d')::DATE AS invoice_date,
       try_strptime(record ->> 'service_date', '%Y-%m-%d')::DATE AS service_date,
       record ->> 'status' AS status,
       (try_cast(record ->> 'amount' AS BIGINT) * 0.01)::DECIMAL(18, 2) AS amount_inr,
       (try_cast(record ->> 'detention_charge' AS BIGINT) * 0.01)::DECIMAL(18, 2) AS detention_charge_inr,
       try_cast(record ->> 'distance_km' AS DOUBLE) AS distance_km,
       record ->> 'created_at_utc' AS created_at_utc
FROM (SELECT response_id, fetched_at, unnest(records) AS record, generate_subscripts(records, 1) AS position FROM billing_pages)
