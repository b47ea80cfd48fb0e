WITH robots AS (
    SELECT site, string_split(html, chr(10)) AS lines
    FROM located_pages
    WHERE path = '/robots.txt' AND http_status = 200
    QUALIFY row_number() OVER (PARTITION BY site ORDER BY fetch_id DESC) = 1
), fields AS (
    SELECT site, line_no, lower(regexp_extract(line, '^\s*([^:#]*?)\s*:', 1)) AS field,
           regexp_extract(line, '^[^:#]*:\s*([^#]*?)\s*(#|$)', 1) AS value
    FROM (SELECT site, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM robots)
), rules AS (
    SELECT *
    FROM fields
    QUALIFY field IN ('allow', 'disallow')
        AND last_value(CASE WHEN field = 'user-agent' THEN value END IGNORE NULLS) OVER (PARTITION BY site ORDER BY line_no) = '*'
)
SELECT url, coalesce(field = 'allow' OR value = '', true) AS allowed, value AS matched_prefix
FROM (SELECT DISTINCT url, site, path FROM located_pages) u
LEFT JOIN rules r ON r.site = u.site AND starts_with(u.path, r.value)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY line_no) = 1
