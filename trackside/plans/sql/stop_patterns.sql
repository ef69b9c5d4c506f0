WITH trips AS (
    SELECT trip_id, list(stop_id ORDER BY stop_sequence) AS stop_ids
    FROM (SELECT DISTINCT * FROM raw_stop_times)
    GROUP BY trip_id
)
SELECT route_id,
       row_number() OVER (PARTITION BY route_id ORDER BY count(*) DESC, min(trip_id))::INT
           AS pattern_rank,
       stop_ids, len(stop_ids)::INT AS n_stops, count(*) AS n_trips, min(trip_id) AS example_trip_id
FROM trips
JOIN timetable_trips USING (trip_id)
GROUP BY route_id, stop_ids
