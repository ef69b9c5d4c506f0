WITH windows AS (
    SELECT route_id, time_bucket(INTERVAL 5 MINUTE, updated_at) AS window_start,
           count(DISTINCT trip_id) FILTER (underway) AS n_underway
    FROM raw_trips
    WHERE route_id IS NOT NULL
    GROUP BY ALL
)
SELECT w.*,
       CASE WHEN w.window_start + INTERVAL 30 MINUTE <= (SELECT max(updated_at) FROM raw_trips)
            THEN coalesce(ahead.n_underway, 0) END AS actual
FROM windows w
LEFT JOIN windows ahead
  ON ahead.route_id = w.route_id AND ahead.window_start = w.window_start + INTERVAL 30 MINUTE
WHERE w.window_start >= '2026-01-03'
