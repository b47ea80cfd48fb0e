WITH RECURSIVE landed AS (
    SELECT pull_id, request_cursor, page ->> 'next_cursor' AS next_cursor, len(records) AS invoices
    FROM billing_pages
    QUALIFY row_number() OVER (PARTITION BY pull_id, request_cursor ORDER BY response_id DESC) = 1
), visited AS (
    SELECT * FROM landed WHERE request_cursor IS NULL
    UNION
    SELECT p.* FROM visited v JOIN landed p ON p.pull_id = v.pull_id AND p.request_cursor = v.next_cursor
), walks AS (
    SELECT v.pull_id, count(*) AS reached, sum(v.invoices)::BIGINT AS invoices, bool_or(v.next_cursor IS NULL) AS ended,
           max(v.next_cursor) FILTER (p.pull_id IS NULL) AS missing
    FROM visited v
    LEFT JOIN landed p ON p.pull_id = v.pull_id AND p.request_cursor = v.next_cursor
    GROUP BY v.pull_id
)
SELECT pull_id,
       CASE WHEN ended THEN 'complete' WHEN reached IS NULL OR missing IS NOT NULL THEN 'broken' ELSE 'loop' END AS outcome,
       coalesce(reached, 0) AS pages_reached,
       coalesce(invoices, 0) AS invoices_reached,
       (SELECT count(*) FROM landed p WHERE p.pull_id = pulls.pull_id) - coalesce(reached, 0) AS pages_unreached,
       missing AS resume_cursor
FROM (SELECT DISTINCT pull_id FROM carrier_responses WHERE endpoint = 'freight_invoices') pulls
LEFT JOIN walks USING (pull_id)
