WITH bodies AS (
    SELECT fetched_at, response_id,
           CASE WHEN json_type(page) = 'ARRAY' THEN json_extract(page, '$[*]')
                WHEN json_array_length(page, '$.carriers') > 0 THEN json_extract(page, '$.carriers[*]')
                WHEN json_array_length(page, '$.results') > 0 THEN json_extract(page, '$.results[*]')
                ELSE json_extract(page, '$.data[*]') END AS records
    FROM (SELECT *, try_cast(body AS JSON) AS page FROM carrier_responses)
    WHERE endpoint = 'carriers' AND http_status = 200
), listed AS (
    SELECT *, record ->> 'carrier_id' AS carrier_id
    FROM (SELECT fetched_at, response_id, unnest(records) AS record, generate_subscripts(records, 1) AS position FROM bodies)
)
SELECT carrier_id, record ->> 'name' AS name, record ->> 'mode' AS mode,
       try_cast(record ->> 'reefer_capable' AS BOOLEAN) AS reefer_capable,
       try_cast(record ->> 'sla_hours' AS INT) AS sla_hours,
       CASE WHEN json_type(record, '$.regions') = 'ARRAY'
            THEN coalesce(array_to_string(json_extract_string(record, '$.regions[*]'), ', '), '') END AS regions,
       count(*) OVER (PARTITION BY carrier_id) AS times_listed
FROM listed
WHERE carrier_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY carrier_id ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
