SELECT * EXCLUDE (iso),
       try_cast(regexp_extract(planned_arrival, iso, 1) AS TIMESTAMP) AS planned_arrival_parsed,
       CASE telematics_vendor
           WHEN 'TELEMATICS_A' THEN try_strptime(actual_arrival, '%Y-%m-%d %H:%M:%S')
           WHEN 'TELEMATICS_B' THEN try_strptime(actual_arrival, '%d-%b-%Y %I:%M %p')
           ELSE try_cast(regexp_extract(actual_arrival, iso, 1) AS TIMESTAMP)
       END AS actual_arrival_parsed
FROM (SELECT *, '^(\d{4}-\d\d-\d\d(?:[T ](?:[01]\d|2[0-3]):\d\d(?::\d\d(?:\.\d+)?)?)?)(?:Z|[+-]\d\d(?::?\d\d)?)?$' AS iso FROM deliveries)
