SELECT delivery_id, telematics_vendor, delay_minutes, planned_arrival_parsed, actual_arrival_parsed
FROM timed_deliveries
