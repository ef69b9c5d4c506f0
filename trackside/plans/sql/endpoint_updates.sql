WITH listed AS (
    SELECT snapshot_id, (generate_subscripts(trips, 1) - 1)::INT AS trip_position,
           last_generated AS updated_at, unnest(trips) AS t
    FROM feed_snapshots
),
predicted AS (
    SELECT *, generate_subscripts(t.stop_time_updates, 1) AS place, unnest(t.stop_time_updates) AS u
    FROM listed
)
SELECT snapshot_id, trip_position, updated_at, t.trip_id, u.stop_id, u.arrival, u.departure
FROM predicted
WHERE place IN (1, len(t.stop_time_updates))
