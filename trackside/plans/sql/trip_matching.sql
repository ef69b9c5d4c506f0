WITH plans AS (
    SELECT regexp_replace(trip_id, '^[^_]*_', '') AS live_id, service_id,
           min(trip_id) AS planned_trip_id, arg_min(route_id, trip_id) AS route_id
    FROM timetable_trips
    WHERE contains(trip_id, '_')
    GROUP BY ALL
),
runs AS (
    SELECT start_date, trip_id, bool_or(underway) AS underway, true AS ran
    FROM raw_trips
    WHERE trip_id IS NOT NULL AND start_date IS NOT NULL
    GROUP BY start_date, trip_id
),
planned AS (
    SELECT start_date, live_id AS trip_id, planned_trip_id, route_id
    FROM (SELECT DISTINCT start_date FROM runs)
    JOIN plans ON service_id = if(isodow(start_date) < 6, 'Weekday', dayname(start_date))
)
SELECT start_date, trip_id,
       CASE WHEN ran IS NULL THEN 'unseen'
            WHEN planned_trip_id IS NULL THEN 'unplanned'
            ELSE 'matched' END AS status,
       planned_trip_id, route_id, coalesce(underway, false) AS was_underway
FROM planned
FULL JOIN runs USING (start_date, trip_id)
