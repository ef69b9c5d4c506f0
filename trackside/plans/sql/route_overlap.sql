WITH served AS (
    SELECT *, count(*) OVER (PARTITION BY route_id) AS n_stops
    FROM (
        SELECT DISTINCT route_id, stop_id FROM raw_stop_times JOIN timetable_trips USING (trip_id)
    )
)
SELECT a.route_id AS route_a, b.route_id AS route_b, count(*) AS n_shared,
       a.n_stops + b.n_stops - n_shared AS n_either, n_shared / n_either AS overlap
FROM served a
JOIN served b ON a.stop_id = b.stop_id AND a.route_id < b.route_id
GROUP BY a.route_id, b.route_id, a.n_stops, b.n_stops
HAVING 10 * n_shared >= n_either
