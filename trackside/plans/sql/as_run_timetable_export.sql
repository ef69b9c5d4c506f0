WITH updates AS (
    SELECT system_id, start_date, trip_id, last_generated, u.stop_id,
           epoch(coalesce(u.arrival, u.departure) - start_date::TIMESTAMP) AS arrives,
           epoch(coalesce(u.departure, u.arrival) - start_date::TIMESTAMP) AS departs
    FROM (
        SELECT *, unnest(stop_time_updates) AS u
        FROM (SELECT system_id, last_generated, unnest(trips, max_depth := 2) FROM feed_snapshots)
        WHERE underway AND last_generated IS NOT NULL AND trip_id <> ''
    )
    WHERE arrives IS NOT NULL AND u.stop_id <> '' AND u.stop_id IN (SELECT stop_id FROM raw_stops)
    QUALIFY row_number() OVER (
        PARTITION BY system_id, start_date, trip_id, u.stop_id
        ORDER BY last_generated DESC, arrives DESC, departs DESC) = 1
),
calls AS (
    SELECT *, row_number() OVER run AS stop_sequence,
           [floor(arrives), floor(least(greatest(departs, arrives), lead(arrives) OVER run))]
               ::BIGINT[] AS times
    FROM updates
    WHERE arrives >= 0
    WINDOW run AS (PARTITION BY system_id, start_date, trip_id ORDER BY arrives, stop_id)
    QUALIFY count(*) OVER (PARTITION BY system_id, start_date, trip_id) > 1
),
written AS (
    SELECT *, [printf('%02d:%02d:%02d', t // 3600, t // 60 % 60, t % 60) FOR t IN times] AS clocks
    FROM calls
)
SELECT system_id, start_date, trip_id, stop_sequence::INT AS stop_sequence, stop_id,
       clocks[1] AS arrival_time, clocks[2] AS departure_time
FROM written
