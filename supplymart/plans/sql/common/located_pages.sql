SELECT *, regexp_extract(url, '^[^:/?#]+://[^/?#]*') AS site, regexp_replace(url, '^[^:/?#]+://[^/?#]*', '') AS path
FROM site_pages
