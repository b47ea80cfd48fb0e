WITH chosen AS (
    SELECT 'full' AS scenario, warehouse_id, 'billed' AS cost_basis, total_freight_cost_inr AS total_cost_inr, total_delivered_eaches
    FROM freight_mart_build
    WHERE (SELECT count(total_freight_cost_inr) FROM freight_mart_build) > 0
    UNION ALL
    SELECT 'full', warehouse_id, 'proxy', total_fuel_cost_inr, total_delivered_eaches
    FROM fuel_proxy_by_warehouse
    WHERE (SELECT count(total_freight_cost_inr) FROM freight_mart_build) = 0
    UNION ALL
    SELECT 'core_only', warehouse_id, 'proxy', total_fuel_cost_inr, total_delivered_eaches
    FROM fuel_proxy_by_warehouse
), divided AS (
    SELECT *, abs(100 * total_cost_inr)::HUGEINT // nullif(total_delivered_eaches, 0) AS paise,
           2 * (abs(100 * total_cost_inr)::HUGEINT % nullif(total_delivered_eaches, 0)) - total_delivered_eaches AS past_half
    FROM chosen
)
SELECT * EXCLUDE (paise, past_half),
       ((sign(total_cost_inr) * (paise + (past_half > 0 OR (past_half = 0 AND paise % 2 = 1))::INT))::BIGINT * 0.01)::DECIMAL(18, 2)
           AS cost_per_each_inr
FROM divided
