WITH sightings AS (
    SELECT trip_id, start_date, updated_at, min(location) AS location
    FROM raw_trips
    WHERE underway AND trip_id IS NOT NULL AND start_date IS NOT NULL AND location IS NOT NULL
    GROUP BY ALL
),
instants AS (
    SELECT unnest(generate_series(
               date_trunc('hour', min(updated_at)), max(updated_at) + INTERVAL 1 HOUR,
               INTERVAL 15 MINUTE)) AS as_of
    FROM sightings
)
SELECT as_of, trip_id, start_date, updated_at, location, stop_name, stop_lat, stop_lon
FROM instants
JOIN sightings ON updated_at <= as_of AND updated_at > as_of - INTERVAL 600 SECOND
LEFT JOIN raw_stops ON stop_id = location
QUALIFY updated_at = max(updated_at) OVER (PARTITION BY as_of, trip_id, start_date)
