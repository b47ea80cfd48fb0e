WITH stamped AS (
    SELECT *,
           regexp_extract(
               created_at_utc, '^(\d{4}-\d\d-\d\d(?:[T ][\d:.]+)?)(?:Z|([+-])(\d\d):?(\d\d))?$', ['clock', 'sign', 'hh', 'mm']
           ) AS iso
    FROM billing_records
    WHERE invoice_date BETWEEN DATE '2025-01-01' AND DATE '2026-06-30'
)
SELECT response_id, position, invoice_id, carrier_id, warehouse_code, route_code, invoice_date, service_date, status,
       amount_inr, detention_charge_inr,
       try_cast(iso.clock AS TIMESTAMP)
           + to_minutes(330 - coalesce(60 * try_cast(iso.sign || iso.hh AS INT) + try_cast(iso.sign || iso.mm AS INT), 0))
           AS created_at_ist
FROM stamped
