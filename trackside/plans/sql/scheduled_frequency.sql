WITH calls AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
                THEN epoch(arrival_time::INTERVAL)::BIGINT END AS arrives,
           CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
                THEN epoch(departure_time::INTERVAL)::BIGINT END AS departs
    FROM raw_stop_times
),
gaps AS (
    SELECT *, departs - lag(departs) OVER (
               PARTITION BY service_id, route_id, stop_id ORDER BY departs) AS gap
    FROM calls
    JOIN timetable_trips USING (trip_id)
    WHERE departs IS NOT NULL
)
SELECT service_id, route_id, stop_id, count(*) AS n_departures,
       min(departs) AS first_seconds, max(departs) AS last_seconds,
       avg(gap) AS mean_gap_seconds, max(gap) AS max_gap_seconds
FROM gaps
GROUP BY ALL
