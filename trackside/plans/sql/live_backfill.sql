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
counted AS (
    SELECT strftime(time_bucket(INTERVAL 5 MINUTE, updated_at), '%Y-%m-%d-%H:%M') AS window_key,
           backfilled,
           count(*) FILTER (table_name = 'raw_trips') AS n_trip_rows,
           count(*) FILTER (table_name <> 'raw_trips') AS n_update_rows
    FROM (SELECT *, false AS backfilled FROM stored UNION ALL SELECT *, true FROM landed)
    GROUP BY ALL
)
SELECT *
FROM counted
QUALIFY backfilled = min(backfilled) OVER (PARTITION BY window_key)
