SELECT count(*) AS warehouse_count, count(*) - count(rate) AS uncovered_count, count(*) = count(rate) AS passed,
       min(rate) AS min_cost_inr, max(rate) AS max_cost_inr,
       first(warehouse_id ORDER BY rate, warehouse_id) FILTER (rate IS NOT NULL) AS cheapest_warehouse_id,
       first(warehouse_id ORDER BY rate DESC, warehouse_id) FILTER (rate IS NOT NULL) AS dearest_warehouse_id,
       (max(rate) - min(rate)) / nullif(min(rate), 0) AS spread
FROM (SELECT warehouse_id, freight_cost_per_delivered_each_inr AS rate FROM freight_mart_build)
