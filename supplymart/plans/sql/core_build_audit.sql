WITH checks(check_name, affected, total, tolerated_pct) AS (
    SELECT 'test_outlets', count(*) FILTER (is_test), count(*), 100.0 FROM outlet_dimension_clean
    UNION ALL SELECT 'duplicate_outlet_codes', count(*) - count(DISTINCT [outlet_code]), count(*), 0 FROM outlet_dimension_clean
    UNION ALL SELECT 'unknown_uom', count(*) - count(*) FILTER (qty_uom IN ('CASE', 'EACH')), count(*), 0 FROM order_lines
    UNION ALL SELECT 'missing_eaches', count(*) - count(ordered_eaches), count(*), 0.1 FROM unit_lines
    UNION ALL SELECT 'order_time_unparsed', count(*) - count(created_at_parsed), count(*), 0 FROM order_times_parsed
    UNION ALL SELECT 'arrival_unparsed', count(actual_arrival) - count(actual_arrival_parsed), count(actual_arrival), 0 FROM timed_deliveries
    UNION ALL SELECT 'negative_returns', count(*) FILTER (return_qty < 0), count(*), 100 FROM returns_credit_notes
    UNION ALL SELECT 'price_window_missing', count(*) - count(price_history_id), count(*), 1 FROM order_lines_priced_as_of
    UNION ALL SELECT 'price_window_surplus', count(*) - count(DISTINCT order_line_id), count(*), 0 FROM order_lines_priced_as_of
)
SELECT check_name, affected, total, coalesce(100 * affected / nullif(total, 0), 0) AS affected_pct,
       100 * affected <= tolerated_pct * total AS passed
FROM checks
