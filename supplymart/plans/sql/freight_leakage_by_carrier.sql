SELECT carrier_id, name,
       count(*) AS invoice_count,
       coalesce(sum(amount_inr), 0)::DECIMAL(28, 2) AS billed_inr,
       coalesce(sum(amount_inr) FILTER (status = 'DISPUTED'), 0)::DECIMAL(28, 2) AS disputed_inr,
       coalesce(sum(detention_charge_inr), 0)::DECIMAL(28, 2) AS detention_inr,
       100 * (disputed_inr + detention_inr)::DOUBLE / nullif(billed_inr, 0) AS leakage_pct,
       (sum(amount_inr) FILTER (distance_km IS NOT NULL))::DOUBLE
           / nullif(sum(distance_km) FILTER (amount_inr IS NOT NULL), 0) AS cost_per_km_inr
FROM last_billing_records
LEFT JOIN carrier_dimension_ingest USING (carrier_id)
GROUP BY carrier_id, name
