WITH predicted AS (
    SELECT system_id, last_generated, t.trip_id, t.start_date, unnest(t.stop_time_updates) AS u
    FROM (SELECT system_id, last_generated, unnest(trips) AS t FROM feed_snapshots)
    WHERE t.underway AND last_generated IS NOT NULL
      AND t.trip_id IS NOT NULL AND t.start_date IS NOT NULL
),
arrivals AS (
    SELECT system_id, trip_id, start_date, u.stop_id,
           last(u.arrival ORDER BY last_generated, u.arrival) AS arrival
    FROM predicted
    WHERE u.stop_id IS NOT NULL AND u.arrival IS NOT NULL
    GROUP BY ALL
),
legs AS (
    SELECT stop_id AS from_stop_id, lead(stop_id) OVER run AS to_stop_id,
           epoch(lead(arrival) OVER run - arrival) AS duration
    FROM arrivals
    WINDOW run AS (PARTITION BY system_id, trip_id, start_date ORDER BY arrival, stop_id)
)
SELECT from_stop_id, to_stop_id, count(*) AS n_legs,
       quantile_cont(duration, 0.5) AS median_seconds, quantile_cont(duration, 0.9) AS p90_seconds,
       max(duration) AS max_seconds
FROM legs
WHERE to_stop_id IS NOT NULL
GROUP BY ALL
