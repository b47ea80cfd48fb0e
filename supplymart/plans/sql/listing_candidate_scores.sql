-- Each step finds the longest common substring of two remainders and queues what lies left and right of it.
WITH RECURSIVE pairs AS (
    SELECT DISTINCT title_clean, pack_value, pack_uom, product_id,
           upper(title_clean) AS title, upper(coalesce(product_name, '')) AS name
    FROM listing_title_normalize t
    JOIN products p ON upper(p.brand) = t.brand AND p.pack_size_value = t.pack_value AND upper(p.pack_size_uom) = t.pack_uom
), steps AS (
    SELECT DISTINCT title, name, 0::BIGINT AS matched, [[title, name]] AS remainders FROM pairs
    UNION ALL
    SELECT title, name, -best[1], [[a[:best[2] - 1], b[:best[3] - 1]], [a[best[2] - best[1]:], b[best[3] - best[1]:]]]
    FROM (
        SELECT *, list_min([[-n, instr(a, substr(b, j, n)), j] FOR n, j IN longest]) AS best
        FROM (
            SELECT *, [len([n FOR n IN range(1, length(b) - j + 2) IF contains(a, substr(b, j, n))])
                       FOR j IN range(1, length(b) + 1)] AS longest
            FROM (SELECT title, name, side[1] AS a, side[2] AS b FROM (SELECT title, name, unnest(remainders) AS side FROM steps))
            WHERE a <> '' AND b <> ''
        )
    )
    WHERE best[1] < 0
), scores AS (
    SELECT title, name, coalesce(2 * sum(matched) / nullif(length(title) + length(name), 0), 1) AS score
    FROM steps
    GROUP BY title, name
)
SELECT title_clean, pack_value, pack_uom, product_id, score,
       (row_number() OVER (PARTITION BY title_clean, pack_value, pack_uom ORDER BY score DESC, product_id))::INT AS candidate_rank
FROM pairs
JOIN scores USING (title, name)
