WITH traffic AS (
    SELECT service_id, coalesce(parent_station, stop_id) AS station_id,
           count(*) AS n_calls, count(DISTINCT route_id) AS n_routes
    FROM (SELECT DISTINCT * FROM raw_stop_times)
    JOIN timetable_trips USING (trip_id)
    LEFT JOIN raw_stops USING (stop_id)
    GROUP BY ALL
)
SELECT service_id,
       row_number() OVER (PARTITION BY service_id ORDER BY n_calls DESC, station_id)::INT
           AS position,
       station_id, stop_name AS station_name, n_calls, n_routes
FROM traffic
LEFT JOIN raw_stops ON stop_id = station_id
QUALIFY position <= 20
