WITH earliest AS (
    SELECT invoice_id, first(status ORDER BY fetched_at, response_id, position) AS first_status
    FROM billing_records
    GROUP BY invoice_id
)
SELECT invoice_id, carrier_id, warehouse_code, invoice_date, status, amount_inr, response_id, first_status
FROM last_billing_records
JOIN earliest USING (invoice_id)
