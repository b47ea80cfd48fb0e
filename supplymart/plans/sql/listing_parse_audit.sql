SELECT CASE WHEN grouping(city) = 0 THEN 'city' WHEN grouping(availability) = 0 THEN 'availability' ELSE 'all' END AS breakdown,
       coalesce(city, availability) AS value,
       count(*) AS listings, count(*) - count(price_inr) AS no_price, count(*) - count(title_raw) AS no_title,
       no_price + no_title = 0 AS passed
FROM listing_mart_build
GROUP BY GROUPING SETS ((), (city), (availability))
