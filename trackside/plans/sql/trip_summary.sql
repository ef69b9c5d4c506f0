WITH listed AS (
    SELECT snapshot_id, (generate_subscripts(trips, 1) - 1)::INT AS trip_position,
           last_generated AS updated_at, unnest(trips) AS t
    FROM feed_snapshots
)
SELECT snapshot_id, trip_position, t.route_id AS service, t.direction,
       coalesce(len(t.stop_time_updates), 0)::INT AS stops_left
FROM listed
