WITH predicted AS (
    SELECT system_id, last_generated, t.trip_id, t.start_date, t.route_id,
           unnest(t.stop_time_updates) AS u
    FROM (SELECT system_id, last_generated, unnest(trips) AS t FROM feed_snapshots)
    WHERE t.underway AND last_generated IS NOT NULL
      AND t.trip_id IS NOT NULL AND t.start_date IS NOT NULL AND t.route_id IS NOT NULL
),
arrivals AS (
    SELECT system_id, trip_id, start_date, route_id, u.stop_id,
           last(u.arrival ORDER BY last_generated, u.arrival) AS arrival
    FROM predicted
    WHERE u.stop_id IS NOT NULL AND u.arrival IS NOT NULL
    GROUP BY ALL
),
gaps AS (
    SELECT route_id, stop_id, epoch(arrival - lag(arrival) OVER at_stop) AS gap
    FROM arrivals
    WINDOW at_stop AS (PARTITION BY route_id, stop_id ORDER BY arrival)
    QUALIFY gap IS NOT NULL
)
SELECT route_id, stop_id, count(*) AS n_gaps,
       avg(gap) AS mean_gap_seconds, max(gap) AS max_gap_seconds,
       sum(gap * gap) / nullif(2 * sum(gap), 0) AS expected_wait_seconds,
       count(*) FILTER (gap < mean_gap / 2) AS n_bunched
FROM (SELECT *, avg(gap) OVER (PARTITION BY route_id, stop_id) AS mean_gap FROM gaps)
GROUP BY ALL
