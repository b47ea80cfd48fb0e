-- Successful invoice responses that hold a valid JSON object, with their first non-empty array of records.
SELECT * EXCLUDE (body),
       CASE WHEN json_array_length(page, '$.invoices') > 0 THEN json_extract(page, '$.invoices[*]')
            WHEN json_array_length(page, '$.results') > 0 THEN json_extract(page, '$.results[*]')
            ELSE json_extract(page, '$.data[*]') END AS records
FROM (SELECT *, try_cast(body AS JSON) AS page FROM carrier_responses)
WHERE endpoint = 'freight_invoices' AND http_status = 200 AND json_type(page) = 'OBJECT'
