WITH title_grams AS (
    SELECT DISTINCT title, unnest([substr(title, i, 3) FOR i IN range(1, length(title) - 1)]) AS gram
    FROM (SELECT DISTINCT upper(title_clean) AS title FROM matched_sightings WHERE matched_product_id IS NULL)
), name_grams AS (
    SELECT DISTINCT product_id, unnest([substr(upper(product_name), i, 3) FOR i IN range(1, length(product_name) - 1)]) AS gram
    FROM products
)
SELECT title, product_id, count(*) / (t.size + n.size - count(*)) AS similarity
FROM (SELECT *, count(*) OVER (PARTITION BY title) AS size FROM title_grams) t
JOIN (SELECT *, count(*) OVER (PARTITION BY product_id) AS size FROM name_grams) n USING (gram)
GROUP BY title, product_id, t.size, n.size
HAVING 10 * count(*) >= 6 * (t.size + n.size - count(*))
