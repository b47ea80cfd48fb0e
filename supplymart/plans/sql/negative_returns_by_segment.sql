SELECT CASE WHEN grouping(return_reason_code) = 0 THEN 'reason' WHEN grouping(disposition) = 0 THEN 'disposition' ELSE 'all' END AS segment,
       coalesce(return_reason_code, disposition) AS value,
       count(*) AS return_count, count(*) FILTER (return_qty < 0) AS negative_count,
       coalesce(100 * negative_count / nullif(count(*), 0), 0) AS negative_pct
FROM returns_credit_notes
GROUP BY GROUPING SETS ((), (return_reason_code), (disposition))
