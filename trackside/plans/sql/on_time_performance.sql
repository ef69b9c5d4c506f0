WITH calls AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
                THEN epoch(arrival_time::INTERVAL)::BIGINT END AS arrives,
           CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
                THEN epoch(departure_time::INTERVAL)::BIGINT END AS departs
    FROM raw_stop_times
),
plans AS (
    SELECT regexp_replace(trip_id, '^[^_]*_', '') AS live_id, service_id,
           min(trip_id) AS planned_trip_id, arg_min(route_id, trip_id) AS route_id
    FROM timetable_trips
    WHERE contains(trip_id, '_')
    GROUP BY ALL
),
predictions AS (
    SELECT trip_id, start_date, stop_id, last(arrival ORDER BY updated_at, arrival) AS arrival
    FROM raw_stop_time_updates
    JOIN raw_trips USING (updated_at, trip_id)
    WHERE underway AND start_date IS NOT NULL AND arrival IS NOT NULL
    GROUP BY ALL
),
termini AS (FROM calls QUALIFY stop_sequence = max(stop_sequence) OVER (PARTITION BY trip_id)),
ended AS (
    SELECT start_date, route_id, epoch(arrival - start_date::TIMESTAMP) - arrives AS lateness
    FROM predictions p
    JOIN plans ON live_id = p.trip_id
         AND service_id = if(isodow(start_date) < 6, 'Weekday', dayname(start_date))
    JOIN termini t ON t.trip_id = planned_trip_id AND t.stop_id = p.stop_id
    WHERE arrives IS NOT NULL
)
SELECT start_date, route_id, count(*) AS n_runs, count(*) FILTER (lateness <= 300) AS n_on_time,
       avg(lateness) AS mean_lateness_seconds, max(lateness) AS max_lateness_seconds
FROM ended
GROUP BY ALL
