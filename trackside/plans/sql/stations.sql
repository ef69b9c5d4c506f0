SELECT stop_id, stop_name
FROM raw_stops
WHERE location_type = 1
