WITH last_sightings AS (
    FROM raw_trips
    WHERE trip_id IS NOT NULL AND start_date IS NOT NULL
    QUALIFY bool_or(underway) OVER (PARTITION BY trip_id, start_date) AND row_number() OVER (
        PARTITION BY trip_id, start_date
        ORDER BY updated_at DESC, num_stops_left, location NULLS FIRST, route_id NULLS FIRST) = 1
)
SELECT trip_id, start_date, route_id, updated_at AS last_seen, location, stop_name, num_stops_left
FROM last_sightings l
LEFT JOIN raw_stops ON stop_id = location
WHERE num_stops_left >= 5 AND EXISTS (
    FROM raw_trips r
    WHERE r.route_id = l.route_id
      AND time_bucket(INTERVAL 5 MINUTE, r.updated_at)
          = time_bucket(INTERVAL 5 MINUTE, l.updated_at) + INTERVAL 5 MINUTE
)
