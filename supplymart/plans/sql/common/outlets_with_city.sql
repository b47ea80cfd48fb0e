SELECT * EXCLUDE (stripped),
       CASE stripped WHEN 'Bangalore' THEN 'Bengaluru' WHEN 'New Delhi' THEN 'Delhi' ELSE stripped END AS city_clean
FROM (SELECT *, regexp_replace(city, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS stripped FROM outlets)
