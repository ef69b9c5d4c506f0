WITH RECURSIVE calls AS (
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
    SELECT trip_id, start_date, stop_id, last(arrival ORDER BY updated_at, arrival) AS arrival,
           max(updated_at) AS predicted_at
    FROM raw_stop_time_updates
    JOIN raw_trips USING (updated_at, trip_id)
    WHERE underway AND start_date IS NOT NULL AND arrival IS NOT NULL
    GROUP BY ALL
),
stops AS (
    SELECT r.trip_id, r.start_date, c.stop_id, route_id, arrives,
           r.start_date + to_seconds(arrives) AS scheduled_arrival,
           epoch(arrival - scheduled_arrival) AS known
    FROM (SELECT DISTINCT trip_id, start_date FROM predictions) r
    JOIN plans ON live_id = r.trip_id
         AND service_id = if(isodow(start_date) < 6, 'Weekday', dayname(start_date))
    JOIN calls c ON c.trip_id = planned_trip_id
    LEFT JOIN predictions p ON p.trip_id = r.trip_id AND p.start_date = r.start_date
         AND p.stop_id = c.stop_id AND epoch(arrival - predicted_at) <= 300
    WHERE arrives IS NOT NULL
    QUALIFY stop_sequence = min(stop_sequence) OVER (
        PARTITION BY r.trip_id, r.start_date, c.stop_id)
),
bracketed AS (
    SELECT *,
           last_value(fix IGNORE NULLS) OVER (run ORDER BY arrives, stop_id) AS a,
           last_value(fix IGNORE NULLS) OVER (run ORDER BY arrives DESC, stop_id DESC) AS b
    FROM (SELECT *, if(known IS NULL, NULL, {arrives: arrives, known: known}) AS fix FROM stops)
    WINDOW run AS (PARTITION BY trip_id, start_date)
),
deviation AS (
    SELECT trip_id, start_date, stop_id, route_id, scheduled_arrival,
           a.known + floor((b.known - a.known) * (arrives - a.arrives)
                           / greatest(b.arrives - a.arrives, 1)) AS lateness_seconds,
           scheduled_arrival + to_seconds(lateness_seconds) AS predicted_arrival
    FROM bracketed
    WHERE a IS NOT NULL AND b IS NOT NULL
),
late AS (
    SELECT trip_id, start_date, route_id,
           first(stop_id ORDER BY predicted_arrival, stop_id) AS onset_stop_id,
           min(predicted_arrival) AS onset_at, max(lateness_seconds) AS max_lateness_seconds
    FROM deviation
    WHERE lateness_seconds > 300
    GROUP BY ALL
),
queued AS (
    SELECT *, lag(deviation) OVER (
               PARTITION BY stop_id ORDER BY predicted_arrival, trip_id, start_date) AS ahead
    FROM deviation
),
led AS (
    SELECT q.trip_id, q.start_date, l.trip_id AS leader_trip_id, l.start_date AS leader_start_date
    FROM queued q
    JOIN late own USING (trip_id, start_date)
    JOIN late l ON l.trip_id = ahead.trip_id AND l.start_date = ahead.start_date
    WHERE lateness_seconds > 300 AND ahead.lateness_seconds > 300 AND l.onset_at < own.onset_at
      AND epoch(predicted_arrival - ahead.predicted_arrival) <= 600
      AND epoch(predicted_arrival - own.onset_at) <= 600
    QUALIFY row_number() OVER (
        PARTITION BY q.trip_id, q.start_date
        ORDER BY predicted_arrival, l.trip_id, l.start_date) = 1
),
chains AS (
    SELECT trip_id, start_date, late AS incident, 0 AS chain_depth
    FROM late
    ANTI JOIN led USING (trip_id, start_date)
    UNION ALL
    SELECT led.trip_id, led.start_date, incident, chain_depth + 1
    FROM chains
    JOIN led ON leader_trip_id = chains.trip_id AND leader_start_date = chains.start_date
)
SELECT late.*, leader_trip_id, leader_start_date,
       incident.trip_id AS incident_trip_id, incident.start_date AS incident_start_date,
       incident.route_id AS incident_route_id, incident.onset_stop_id AS incident_stop_id,
       incident.onset_at AS incident_at, chain_depth
FROM late
JOIN chains USING (trip_id, start_date)
LEFT JOIN led USING (trip_id, start_date)
