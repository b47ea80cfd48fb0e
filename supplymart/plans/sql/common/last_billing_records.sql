SELECT *
FROM billing_records
WHERE invoice_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
