WITH billed AS (
    SELECT warehouse_id, try_cast(regexp_extract(route_code, '^RT(\d+)$', 1) AS BIGINT) AS route_id,
           service_date AS service_day, count(*) AS bills, sum(amount_inr) AS amount
    FROM last_billing_records
    JOIN warehouses USING (warehouse_code)
    GROUP BY ALL
), delivered AS (
    SELECT warehouse_id, route_id, planned_arrival_parsed::DATE AS service_day, count(*) AS trips, sum(fuel_cost_inr) AS fuel
    FROM (SELECT DISTINCT * FROM timed_deliveries)
    JOIN warehouses USING (warehouse_id)
    GROUP BY ALL
)
SELECT warehouse_id, route_id, service_day, coalesce(bills, 0) AS invoice_count, coalesce(trips, 0) AS delivery_count,
       coalesce(amount, 0)::DECIMAL(28, 2) AS billed_inr, coalesce(fuel, 0)::DECIMAL(28, 2) AS fuel_inr,
       CASE WHEN trips IS NULL THEN 'billed_only' WHEN bills IS NULL THEN 'delivered_only' ELSE 'both' END AS outcome
FROM billed
FULL JOIN delivered USING (warehouse_id, route_id, service_day)
WHERE route_id IS NOT NULL AND service_day IS NOT NULL
