WITH listed AS (
    SELECT snapshot_id, (generate_subscripts(trips, 1) - 1)::INT AS trip_position,
           last_generated AS updated_at, unnest(trips) AS t
    FROM feed_snapshots
),
predicted AS (
    SELECT snapshot_id, trip_position,
           (generate_subscripts(t.stop_time_updates, 1) - 1)::INT AS update_position,
           updated_at, t.trip_id, unnest(t.stop_time_updates) AS u
    FROM listed
)
SELECT * EXCLUDE (u), u.stop_id, u.arrival, u.departure
FROM predicted
