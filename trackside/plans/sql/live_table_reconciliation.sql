WITH trips AS (
    SELECT updated_at, trip_id, count(*) AS n_rows, sum(least(num_stops_left, 2))::BIGINT AS n_due
    FROM raw_trips
    GROUP BY ALL
),
updates AS (SELECT updated_at, trip_id, count(*) AS n_rows FROM raw_stop_time_updates GROUP BY ALL)
SELECT coalesce(t.updated_at, u.updated_at) AS updated_at,
       coalesce(t.trip_id, u.trip_id) AS trip_id,
       coalesce(t.n_rows, 0) AS n_trip_rows, coalesce(n_due, 0) AS expected_updates,
       coalesce(u.n_rows, 0) AS stored_updates
FROM trips t
FULL JOIN updates u ON u.updated_at = t.updated_at AND u.trip_id IS NOT DISTINCT FROM t.trip_id
WHERE expected_updates <> stored_updates
