SELECT DISTINCT invoice_id, invoice_date, carrier_id, warehouse_code, status, amount_inr
FROM freight_invoice_ingest
WHERE invoice_id IS NOT NULL
