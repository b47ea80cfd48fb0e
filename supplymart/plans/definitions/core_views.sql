-- Facts are reduced per order before they meet, so a large order shrinks first and bucketed tables need no shuffle.

CREATE OR REPLACE VIEW live_outlets
COMMENT 'Undeleted outlets that are known not to be test accounts' AS
SELECT outlet_id, outlet_code, outlet_name, city_clean AS city, region_id FROM dim_outlets WHERE NOT is_test;

CREATE OR REPLACE VIEW order_totals
COMMENT 'Lines and eaches of each order that has any' AS
SELECT order_id, ordered_on, order_month, count(*) AS line_count,
    sum(ordered_eaches) AS ordered_eaches, sum(delivered_eaches) AS delivered_eaches
FROM fact_order_lines_clean
GROUP BY order_id, ordered_on, order_month;

CREATE OR REPLACE FUNCTION fill_rate_between(from_day DATE DEFAULT NULL, before_day DATE DEFAULT NULL)
RETURNS TABLE
COMMENT 'Fill rate per outlet for orders dated from one day until before another, where NULL leaves a side open'
RETURN
SELECT outlet_id, outlet_code, outlet_name, city, region_id, total_ordered_eaches, total_delivered_eaches,
    try_divide(total_delivered_eaches, total_ordered_eaches) AS fill_rate_eaches
FROM (
    SELECT outlet_id, sum(ordered_eaches) AS total_ordered_eaches, sum(delivered_eaches) AS total_delivered_eaches
    FROM order_totals totals JOIN fact_orders_clean orders USING (order_id)
    WHERE order_status <> 'CANCELLED'
        AND (from_day IS NULL OR totals.ordered_on >= from_day
            AND totals.order_month >= trunc(from_day, 'month') AND orders.order_month >= trunc(from_day, 'month'))
        AND (before_day IS NULL OR totals.ordered_on < before_day
            AND totals.order_month < before_day AND orders.order_month < before_day)
    GROUP BY outlet_id
)
JOIN live_outlets USING (outlet_id);

CREATE OR REPLACE VIEW fill_rate_by_outlet
COMMENT 'Eaches delivered over eaches ordered per outlet, over all history' AS
SELECT * FROM fill_rate_between(NULL, NULL);

CREATE OR REPLACE VIEW otif_by_region
COMMENT 'Delivered within an hour and to the minute. Hits count rows, and the divisor counts distinct deliveries' AS
WITH per_delivery AS (
    SELECT order_id,
        count_if(delivery_status = 'DELIVERED' AND delay_minutes <= 60) AS within_grace,
        count_if(delivery_status = 'DELIVERED' AND delay_minutes <= 0) AS to_the_minute
    FROM fact_deliveries_clean
    GROUP BY order_id, delivery_id
), per_outlet AS (
    SELECT outlet_id, count(*) AS deliveries, sum(within_grace) AS within_grace, sum(to_the_minute) AS to_the_minute
    FROM per_delivery JOIN fact_orders_clean USING (order_id)
    GROUP BY outlet_id
)
SELECT region_id, region_name, sum(deliveries) AS total_deliveries, sum(within_grace) AS otif_count_60min_grace,
    sum(within_grace) / sum(deliveries) AS otif_rate_60min_grace,
    sum(to_the_minute) / sum(deliveries) AS otif_rate_strict
FROM per_outlet JOIN live_outlets USING (outlet_id) JOIN regions USING (region_id)
GROUP BY region_id, region_name;

CREATE OR REPLACE VIEW route_lateness
COMMENT 'The fraction of delivery rows over two hours late, for routes with ten or more' AS
SELECT route_id, count(*) AS total_deliveries, count_if(delay_minutes > 120) AS late_over_2hr_count,
    count_if(delay_minutes > 120) / count(*) AS pct_late_over_2hr
FROM fact_deliveries_clean
GROUP BY route_id
HAVING count(*) >= 10;

CREATE OR REPLACE VIEW cold_chain_excursions
COMMENT 'Temperature excursions per hundred delivery rows, with and without chilled goods' AS
WITH cargo AS (
    SELECT order_id, max(IF(is_chilled = 1, 1, 0)) AS has_chilled_item
    FROM fact_order_lines_clean JOIN products USING (product_id)
    GROUP BY order_id
), flags AS (
    SELECT order_id, count(*) AS deliveries, sum(temperature_excursion_flag) AS excursions
    FROM fact_deliveries_clean
    GROUP BY order_id
)
SELECT has_chilled_item, sum(deliveries) AS total_deliveries, sum(excursions) AS excursion_count,
    100 * sum(excursions) / sum(deliveries) AS excursions_per_100
FROM flags JOIN cargo USING (order_id)
GROUP BY has_chilled_item;

CREATE OR REPLACE VIEW freight_cost_proxy_by_warehouse
COMMENT 'Hand-entered fuel cost per each. The total counts a delivery once per order line, as it always has' AS
WITH trips AS (
    SELECT order_id, warehouse_id, count(DISTINCT delivery_id) AS deliveries, count(*) AS delivery_rows,
        sum(fuel_cost_inr) AS fuel_cost_inr
    FROM fact_deliveries_clean
    GROUP BY order_id, warehouse_id
), totals AS (
    SELECT warehouse_id, sum(deliveries) AS total_deliveries,
        CAST(sum(fuel_cost_inr * line_count) AS DECIMAL(28, 2)) AS total_fuel_cost_inr,
        CAST(sum(fuel_cost_inr) AS DECIMAL(28, 2)) AS fuel_cost_once_inr,
        sum(delivered_eaches * delivery_rows) AS total_delivered_eaches
    FROM trips JOIN order_totals USING (order_id)
    GROUP BY warehouse_id
)
SELECT *, try_divide(double(total_fuel_cost_inr), total_delivered_eaches) AS fuel_cost_per_each_inr FROM totals;

CREATE OR REPLACE VIEW returns_by_category
COMMENT 'Returned quantity and credit per ABC class and reason' AS
SELECT abc_class, return_reason_code, count(*) AS return_count, sum(return_qty_abs) AS total_return_qty,
    CAST(sum(credit_note_value_inr) AS DECIMAL(28, 2)) AS total_credit_note_value_inr
FROM fact_returns_clean JOIN products USING (product_id)
GROUP BY abc_class, return_reason_code;
