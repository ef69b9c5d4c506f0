WITH calls AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
                THEN epoch(arrival_time::INTERVAL)::BIGINT END AS arrives,
           CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
                THEN epoch(departure_time::INTERVAL)::BIGINT END AS departs
    FROM raw_stop_times
),
spans AS (
    SELECT service_id, route_id, trip_id,
           min(least(arrives, departs)) AS starts, max(greatest(arrives, departs)) AS ends
    FROM calls
    JOIN timetable_trips USING (trip_id)
    GROUP BY ALL
    HAVING starts < ends
),
at_start AS (
    SELECT a.*, count(*) AS running
    FROM spans a
    JOIN spans b USING (service_id, route_id)
    WHERE b.starts <= a.starts AND a.starts < b.ends
    GROUP BY ALL
)
SELECT service_id, route_id, count(*) AS n_trips, sum(ends - starts)::BIGINT AS running_seconds,
       max(running) AS peak_trains, first(starts ORDER BY running DESC, starts) AS peak_at_seconds
FROM at_start
GROUP BY ALL
