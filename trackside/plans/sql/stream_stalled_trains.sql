WITH used AS (
    SELECT *, max(current_stop_sequence_index) OVER (PARTITION BY trip_id, start_date) AS furthest
    FROM raw_trips
    WHERE underway AND trip_id IS NOT NULL AND start_date IS NOT NULL
      AND current_stop_sequence_index IS NOT NULL
)
SELECT trip_id, start_date, furthest AS furthest_index,
       min(location) FILTER (current_stop_sequence_index = furthest) AS location,
       min(updated_at) FILTER (current_stop_sequence_index = furthest) AS reached_at,
       max(updated_at) AS last_seen,
       epoch(last_seen - reached_at) AS waiting_seconds,
       waiting_seconds >= 600 AS stalled
FROM used
GROUP BY trip_id, start_date, furthest
