WITH sightings AS (
    SELECT trip_id, start_date, updated_at, min(location) AS location
    FROM raw_trips
    WHERE underway AND trip_id IS NOT NULL AND start_date IS NOT NULL AND location IS NOT NULL
    GROUP BY ALL
),
marked AS (
    SELECT *, row_number() OVER (PARTITION BY trip_id, start_date ORDER BY updated_at)
              - row_number() OVER (PARTITION BY trip_id, start_date, location ORDER BY updated_at)
              AS spell
    FROM sightings
)
SELECT trip_id, start_date, min(updated_at) AS first_seen, max(updated_at) AS last_seen,
       location, stop_name, epoch(last_seen - first_seen) AS stalled_seconds,
       count(*) AS n_sightings
FROM marked
LEFT JOIN raw_stops ON stop_id = location
GROUP BY trip_id, start_date, location, stop_name, spell
HAVING stalled_seconds >= 600
