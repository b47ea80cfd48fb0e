WITH starts AS (
    SELECT url, site, path, split_part(path, '/', 3) AS place,
           coalesce(try_cast(regexp_extract(html, '(?i)page[\s\pZ]+\d+[\s\pZ]+of[\s\pZ]+(\d+)', 1) AS INT), 1) AS total_pages
    FROM located_pages
    WHERE http_status = 200 AND regexp_full_match(path, '/city/[^/?#]+/(page/1|index)\.html')
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetch_id DESC) = 1
), planned AS (
    SELECT CASE WHEN n = 1 THEN url
                WHEN path LIKE '%/index.html' THEN format('{}/city/{}/index_p{}.html', site, place, n)
                ELSE format('{}/city/{}/page/{}.html', site, place, n) END AS url,
           place AS city, n::INT AS page_no, total_pages
    FROM (SELECT *, unnest(generate_series(1, total_pages)) AS n FROM starts)
)
SELECT *, CASE WHEN url IN (SELECT url FROM site_pages WHERE http_status = 200) THEN 'fetched'
               WHEN url IN (SELECT url FROM site_pages) THEN 'failed'
               ELSE 'pending' END AS state
FROM planned
