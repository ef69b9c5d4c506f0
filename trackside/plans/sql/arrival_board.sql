WITH newest AS (
    FROM feed_snapshots
    WHERE feed_id IN ('1', 'A', 'B', 'G', 'J', 'L', 'N', 'SIR') AND last_generated IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY system_id, feed_id ORDER BY last_generated DESC, snapshot_id DESC) = 1
),
listed AS (SELECT last_generated, unnest(trips) AS t FROM newest),
predicted AS (
    SELECT last_generated, t.trip_id, t.route_id, unnest(t.stop_time_updates) AS u FROM listed
),
due AS (
    SELECT u.stop_id, trip_id, route_id, u.arrival
    FROM predicted
    WHERE trip_id IS NOT NULL AND u.stop_id IS NOT NULL AND u.arrival >= last_generated
    QUALIFY row_number() OVER (
        PARTITION BY u.stop_id, trip_id ORDER BY u.arrival, route_id NULLS LAST) = 1
)
SELECT stop_id,
       row_number() OVER (PARTITION BY stop_id ORDER BY arrival, trip_id)::INT AS position,
       stop_name, trip_id, route_id, arrival
FROM due
LEFT JOIN raw_stops USING (stop_id)
QUALIFY position <= 3
