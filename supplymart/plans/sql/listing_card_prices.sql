WITH found AS (
    SELECT fetch_id, position,
           regexp_extract_all(card, '(?s)<span class="(?:[^"]* )?price(?: [^"]*)?">(.*?)</span>', 1)[1] AS in_span,
           regexp_extract_all(card, '<span class="pricing-block" data-price-paise="([^"]*)"', 1)[1] AS in_paise,
           regexp_extract_all(card, '(?s)<div class="amt">(.*?)</div>', 1)[1] AS in_div,
           regexp_extract_all(card, '(?s)<b class="sellingPrice">(.*?)</b>', 1)[1] AS in_bold
    FROM page_cards
)
SELECT fetch_id, position,
       CASE WHEN in_span IS NOT NULL THEN 'price' WHEN in_paise IS NOT NULL THEN 'pricing-block'
            WHEN in_div IS NOT NULL THEN 'amt' WHEN in_bold IS NOT NULL THEN 'sellingPrice' END AS markup,
       CASE markup
           WHEN 'pricing-block' THEN (try_cast(in_paise AS BIGINT) * 0.01)::DECIMAL(18, 2)
           WHEN 'amt' THEN try_cast(regexp_extract(replace(in_div, ',', ''), '\d+\.\d+') AS DECIMAL(18, 2))
           ELSE try_cast(regexp_extract(replace(coalesce(in_span, in_bold), ',', ''), '\d+(\.\d+)?') AS DECIMAL(18, 2))
       END AS price_inr
FROM found
