WITH sightings AS (
    SELECT trip_id, start_date, updated_at, max(arrival) AS feed_arrival
    FROM raw_trips
    JOIN raw_stop_time_updates USING (updated_at, trip_id)
    WHERE underway AND start_date IS NOT NULL AND arrival IS NOT NULL
    GROUP BY ALL
),
outcomes AS (
    SELECT trip_id, start_date, arg_max(feed_arrival, updated_at) AS outcome
    FROM sightings
    GROUP BY ALL
    HAVING epoch(outcome - max(updated_at)) <= 300
)
SELECT *
FROM sightings
LEFT JOIN outcomes USING (trip_id, start_date)
WHERE updated_at >= '2026-01-03'
