WITH alerts AS (
    SELECT route_id, trip_id, time_bucket(INTERVAL 5 MINUTE, updated_at) AS window_start
    FROM raw_trips
    WHERE has_delay_alert AND route_id IS NOT NULL
),
marked AS (
    SELECT *, count(DISTINCT trip_id) OVER (PARTITION BY route_id, window_start) AS in_window,
           window_start - to_minutes(
               5 * dense_rank() OVER (PARTITION BY route_id ORDER BY window_start)) AS episode
    FROM alerts
)
SELECT route_id, min(window_start) AS episode_start,
       max(window_start) + INTERVAL 5 MINUTE AS episode_end,
       count(DISTINCT window_start) AS n_windows,
       count(DISTINCT trip_id) AS n_trips, max(in_window) AS peak_trips
FROM marked
GROUP BY route_id, episode
