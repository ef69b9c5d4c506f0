WITH calls AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
                THEN epoch(arrival_time::INTERVAL)::BIGINT END AS arrives,
           CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
                THEN epoch(departure_time::INTERVAL)::BIGINT END AS departs
    FROM raw_stop_times
),
numbered AS (
    SELECT *, coalesce(arrives, departs) AS known,
           row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS place
    FROM calls
),
timed AS (SELECT trip_id, place, known FROM numbered WHERE known IS NOT NULL)
SELECT c.trip_id, c.stop_sequence, c.stop_id,
       coalesce(c.known, b.known + (a.known - b.known) * (c.place - b.place) / (a.place - b.place))
           AS time_seconds,
       c.known IS NULL AND time_seconds IS NOT NULL AS estimated
FROM numbered c
ASOF LEFT JOIN timed b ON b.trip_id = c.trip_id AND c.place > b.place
ASOF LEFT JOIN timed a ON a.trip_id = c.trip_id AND c.place < a.place
