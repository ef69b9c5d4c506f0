WITH calls AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
                THEN epoch(arrival_time::INTERVAL)::BIGINT END AS arrives,
           CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
                THEN epoch(departure_time::INTERVAL)::BIGINT END AS departs
    FROM raw_stop_times
),
legs AS (
    SELECT stop_id AS from_stop_id, lead(stop_id) OVER trip AS to_stop_id,
           lead(arrives) OVER trip - departs AS duration
    FROM calls
    WINDOW trip AS (PARTITION BY trip_id ORDER BY stop_sequence)
)
SELECT from_stop_id, to_stop_id, count(*) AS n_legs,
       count(*) FILTER (duration >= 0) AS n_timed,
       min(duration) FILTER (duration >= 0) AS min_seconds,
       median(duration) FILTER (duration >= 0) AS median_seconds,
       max(duration) FILTER (duration >= 0) AS max_seconds
FROM legs
WHERE to_stop_id IS NOT NULL
GROUP BY ALL
