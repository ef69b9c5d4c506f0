WITH listed AS (
    SELECT strftime(time_bucket(INTERVAL 5 MINUTE, last_generated), '%Y-%m-%d-%H:%M') AS window_key,
           last_generated AS updated_at, unnest(trips) AS t
    FROM feed_snapshots
    WHERE feed_id IN ('1', 'A', 'B', 'G', 'J', 'L', 'N', 'SIR') AND last_generated >= '2026-01-01'
),
predicted AS (
    SELECT *, generate_subscripts(t.stop_time_updates, 1) AS place, unnest(t.stop_time_updates) AS u
    FROM listed
)
SELECT 'raw_trips' AS table_name, window_key, updated_at,
       t.* EXCLUDE (has_delay_alert, stop_time_updates),
       coalesce(len(t.stop_time_updates), 0)::INT AS num_stops_left, t.has_delay_alert
FROM listed
UNION ALL BY NAME
SELECT 'raw_stop_time_updates' AS table_name, window_key, updated_at,
       t.trip_id, u.stop_id, u.arrival, u.departure
FROM predicted
WHERE place IN (1, len(t.stop_time_updates))
