-- Pages are cut before each div tag. A card ends at the first closing tag that brings the depth back.
WITH pieces AS (
    SELECT fetch_id, url, city, unnest(parts) AS piece, generate_subscripts(parts, 1) AS piece_no
    FROM (
        SELECT *, string_split(regexp_replace(html, '</?div\b', chr(1) || '\0', 'g'), chr(1)) AS parts
        FROM site_pages
        WHERE http_status = 200
    )
), nested AS (
    SELECT *,
           sum(starts_with(piece, '<div')::INT - starts_with(piece, '</div')::INT) OVER earlier AS depth,
           count(*) FILTER (regexp_matches(piece, '^<div[^>]*\sclass=["'']([^"'']*\s)?product-item[\s"'']')) OVER earlier AS position
    FROM pieces
    WINDOW earlier AS (PARTITION BY fetch_id ORDER BY piece_no)
), opened AS (
    SELECT *, first(depth) OVER (PARTITION BY fetch_id, position ORDER BY piece_no) AS card_depth FROM nested WHERE position > 0
), closed AS (
    SELECT *, min(piece_no) FILTER (depth < card_depth) OVER (PARTITION BY fetch_id, position) AS closing_no FROM opened
), whole AS (
    SELECT fetch_id, position::INT AS position, url, city, string_agg(piece, '' ORDER BY piece_no) || '</div>' AS card_html
    FROM closed
    WHERE piece_no < closing_no
    GROUP BY ALL
), decoded AS (
    SELECT *, card_html.replace('&middot;', '·').replace('&#8377;', '₹').replace('&#x27;', '''').replace('&amp;', '&') AS card
    FROM whole
)
SELECT *,
       [trim(regexp_replace(line, '([\s\pZ]*<[^>]*>)+[\s\pZ]*', ' ', 'g'))
        FOR line IN regexp_extract_all(card, '(?s)<div class="(?:[^"]* )?muted(?: [^"]*)?">.*?</div>')] AS details
FROM decoded
