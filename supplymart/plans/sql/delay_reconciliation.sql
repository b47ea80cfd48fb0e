WITH errors AS (
    SELECT DISTINCT delivery_id, telematics_vendor,
           abs(floor(epoch(actual_arrival_parsed - planned_arrival_parsed) / 60) - delay_minutes)::BIGINT AS minutes_off
    FROM timed_deliveries
)
SELECT telematics_vendor, count(*) AS deliveries, count(minutes_off) AS comparable, count(*) FILTER (minutes_off > 1) AS disagreeing,
       max(minutes_off) AS max_error_minutes, avg(minutes_off) AS mean_error_minutes
FROM errors
GROUP BY telematics_vendor
