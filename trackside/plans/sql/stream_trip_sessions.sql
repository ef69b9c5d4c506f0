WITH paused AS (
    SELECT *, updated_at - lag(updated_at) OVER (PARTITION BY trip_id ORDER BY updated_at) AS pause
    FROM raw_trips
    WHERE underway AND trip_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (epoch(pause) > 1800)
                  OVER (PARTITION BY trip_id ORDER BY updated_at) AS journey
    FROM paused
)
SELECT trip_id, min(updated_at) AS first_seen, max(updated_at) AS last_seen, count(*) AS n_rows,
       count(*) FILTER (has_delay_alert) AS n_alerts, min(num_stops_left) AS min_stops_left
FROM numbered
GROUP BY trip_id, journey
