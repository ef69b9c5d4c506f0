WITH runs AS (
    FROM (SELECT system_id, last_generated, unnest(trips, max_depth := 2) FROM feed_snapshots)
    WHERE last_generated IS NOT NULL
      AND trip_id IS NOT NULL AND start_date IS NOT NULL AND route_id IS NOT NULL
),
observed AS (
    SELECT route_id, u.stop_id, last(u.arrival ORDER BY last_generated, u.arrival) AS arrival
    FROM (SELECT *, unnest(stop_time_updates) AS u FROM runs WHERE underway)
    WHERE u.stop_id IS NOT NULL AND u.arrival IS NOT NULL
    GROUP BY system_id, trip_id, start_date, route_id, u.stop_id
),
planned AS (
    SELECT route_id, stop_id, start_date + try_cast(arrival_time AS INTERVAL) AS arrival
    FROM (SELECT DISTINCT * FROM raw_stop_times)
    JOIN timetable_trips USING (trip_id)
    JOIN (SELECT route_id, stop_id, min(arrival) AS a, max(arrival) AS b FROM observed GROUP BY ALL)
         USING (route_id, stop_id)
    JOIN (SELECT DISTINCT start_date FROM runs)
         ON service_id = if(isodow(start_date) < 6, 'Weekday', dayname(start_date))
    WHERE regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
      AND arrival BETWEEN a AND b
),
gaps AS (
    SELECT *, epoch(arrival - lag(arrival) OVER (
               PARTITION BY route_id, stop_id, seen ORDER BY arrival)) AS gap
    FROM (SELECT *, true AS seen FROM observed UNION ALL SELECT *, false FROM planned)
)
SELECT route_id, stop_id,
       count(*) FILTER (seen) AS n_observed, count(*) FILTER (NOT seen) AS n_planned,
       sum(gap * gap) FILTER (seen) / nullif(2 * sum(gap) FILTER (seen), 0)
           AS observed_wait_seconds,
       sum(gap * gap) FILTER (NOT seen) / nullif(2 * sum(gap) FILTER (NOT seen), 0)
           AS planned_wait_seconds,
       observed_wait_seconds - planned_wait_seconds AS excess_wait_seconds
FROM gaps
GROUP BY route_id, stop_id
