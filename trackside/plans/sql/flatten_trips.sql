WITH listed AS (
    SELECT snapshot_id, (generate_subscripts(trips, 1) - 1)::INT AS trip_position,
           last_generated AS updated_at, unnest(trips) AS t
    FROM feed_snapshots
)
SELECT snapshot_id, trip_position, updated_at,
       t.* EXCLUDE (has_delay_alert, stop_time_updates),
       coalesce(len(t.stop_time_updates), 0)::INT AS num_stops_left, t.has_delay_alert
FROM listed
