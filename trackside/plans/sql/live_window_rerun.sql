WITH stored AS (
    SELECT 'raw_trips' AS table_name, updated_at, trip_id FROM raw_trips
    UNION ALL
    SELECT 'raw_stop_time_updates', updated_at, trip_id FROM raw_stop_time_updates
),
listed AS (
    SELECT last_generated AS updated_at, unnest(trips) AS t
    FROM feed_snapshots
    WHERE feed_id IN ('1', 'A', 'B', 'G', 'J', 'L', 'N', 'SIR') AND last_generated >= '2026-01-01'
),
landed AS (
    SELECT 'raw_trips' AS table_name, updated_at, t.trip_id FROM listed
    UNION ALL
    SELECT 'raw_stop_time_updates', updated_at, t.trip_id
    FROM (SELECT *, unnest(t.stop_time_updates[:2]) FROM listed)
),
afterwards AS (
    FROM stored WHERE updated_at < '2026-01-03 14:30' OR updated_at >= '2026-01-03 15:30'
    UNION ALL
    FROM landed WHERE updated_at >= '2026-01-03 14:30' AND updated_at < '2026-01-03 15:30'
)
SELECT table_name,
       strftime(time_bucket(INTERVAL 5 MINUTE, updated_at), '%Y-%m-%d-%H:%M') AS window_key,
       count(*) AS n_rows, count(DISTINCT trip_id) AS n_trip_ids,
       min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at
FROM afterwards
GROUP BY ALL
