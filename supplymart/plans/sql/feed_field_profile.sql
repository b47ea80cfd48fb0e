WITH objects AS (
    SELECT 'envelope' AS level, page AS item, fetched_at FROM billing_pages
    UNION ALL
    SELECT 'record', unnest(records), fetched_at FROM billing_pages
)
SELECT level, field, count(*) AS occurrences, count(*) FILTER (json_type(item -> field) = 'NULL') AS null_values,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM (SELECT *, unnest(json_keys(item)) AS field FROM objects)
GROUP BY ALL
