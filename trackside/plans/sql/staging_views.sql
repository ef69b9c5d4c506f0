SELECT 'stg_trips' AS model, count(*) AS n_rows, count(DISTINCT location) AS n_stops
FROM raw_trips
WHERE underway
UNION ALL
SELECT 'stg_stops', count(*), count(DISTINCT stop_id) FROM raw_stops WHERE location_type = 1
UNION ALL
SELECT 'stg_stop_time_updates', count(*), count(DISTINCT stop_id) FROM raw_stop_time_updates
UNION ALL
SELECT 'stg_route_stops', count(*), count(DISTINCT stop_id)
FROM (
    SELECT DISTINCT regexp_extract(trip_id, '_([^_.]+)[.]+[NS][^_]*$', 1) AS route_id, stop_id
    FROM raw_stop_times
    WHERE route_id <> ''
)
