WITH numbered AS (
    SELECT *, row_number() OVER (
                  PARTITION BY warehouse_code, invoice_id ORDER BY fetched_at DESC, response_id DESC, position DESC
              ) = 1 AS is_last
    FROM billing_records
    WHERE invoice_id IS NOT NULL AND invoice_date BETWEEN DATE '2025-01-01' AND DATE '2026-06-30'
)
SELECT warehouse_code, count(*) AS record_count, count(DISTINCT invoice_id) AS invoice_count,
       coalesce(sum(amount_inr), 0)::DECIMAL(28, 2) AS landed_inr,
       coalesce(sum(amount_inr) FILTER (is_last), 0)::DECIMAL(28, 2) AS payable_inr,
       100 * (landed_inr - payable_inr)::DOUBLE / nullif(payable_inr, 0) AS inflation_pct
FROM numbered
GROUP BY warehouse_code
