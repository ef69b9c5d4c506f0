WITH newest AS (
    FROM feed_snapshots
    WHERE feed_id IN ('1', 'A', 'B', 'G', 'J', 'L', 'N', 'SIR') AND last_generated IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY system_id, feed_id ORDER BY last_generated DESC, snapshot_id DESC) = 1
),
listed AS (SELECT system_id, feed_id, last_generated, unnest(trips) AS t FROM newest)
SELECT system_id, feed_id, last_generated AS updated_at,
       t.trip_id, t.route_id, t.direction, t.location, t.location_status, stop_name
FROM listed
LEFT JOIN raw_stops ON stop_id = t.location
WHERE t.underway
