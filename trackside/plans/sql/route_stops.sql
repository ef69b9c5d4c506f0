SELECT DISTINCT regexp_extract(trip_id, '_([^_.]+)[.]+[NS][^_]*$', 1) AS route_id, stop_id
FROM raw_stop_times
WHERE route_id <> ''
