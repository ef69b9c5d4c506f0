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
)
SELECT *, lag(trip_id) OVER at_stop AS previous_trip_id,
       epoch(arrival - lag(arrival) OVER at_stop) AS headway_seconds
FROM arrivals
WINDOW at_stop AS (PARTITION BY stop_id ORDER BY arrival, trip_id, start_date, system_id)
