WITH compared AS (
    SELECT *, CASE WHEN listing_id IS NOT NULL AND count(*) OVER same >= 3
                   THEN median(price_inr::DECIMAL(20, 3)) OVER same END AS usual
    FROM competitor_listings
    WHERE price_inr IS NOT NULL
    WINDOW same AS (PARTITION BY city, listing_id)
)
SELECT listing_id, city, last_seen, price_inr, mrp_inr, usual::DOUBLE AS median_price_inr,
       CASE WHEN price_inr <= 0 THEN 'not_positive'
            WHEN mrp_inr > 0 AND (price_inr > 2 * mrp_inr OR 2 * price_inr < mrp_inr) THEN 'off_mrp'
            WHEN price_inr > 2 * usual OR 2 * price_inr < usual THEN 'off_history' END AS reason
FROM compared
WHERE reason IS NOT NULL
