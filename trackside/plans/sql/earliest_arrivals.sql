WITH RECURSIVE calls AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
                THEN epoch(arrival_time::INTERVAL)::BIGINT END AS arrives,
           CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
                THEN epoch(departure_time::INTERVAL)::BIGINT END AS departs
    FROM raw_stop_times
),
walks AS (
    SELECT from_stop_id, to_stop_id, min(greatest(min_transfer_time, 0))::BIGINT AS walk_seconds
    FROM transfers
    WHERE transfer_type IS DISTINCT FROM 3 AND from_stop_id <> to_stop_id
    GROUP BY ALL
),
visits AS (
    SELECT calls.*, coalesce(parent_station, stop_id) AS station_id
    FROM calls
    JOIN timetable_trips USING (trip_id)
    LEFT JOIN raw_stops USING (stop_id)
    WHERE service_id = 'Weekday'
),
moves AS MATERIALIZED (
    SELECT a.station_id AS source, b.station_id AS target, a.departs, b.arrives,
           NULL::BIGINT AS walk
    FROM visits a
    JOIN visits b ON a.trip_id = b.trip_id AND a.stop_sequence < b.stop_sequence
    WHERE b.arrives >= a.departs
    UNION ALL
    SELECT from_stop_id, to_stop_id, NULL, NULL, walk_seconds FROM walks
),
best (station_id, clock) USING KEY (station_id) AS (
    SELECT 'X00', 50400::BIGINT
    UNION ALL
    SELECT target, min(coalesce(arrives, best.clock + walk)) AS offer
    FROM best
    JOIN moves ON source = best.station_id AND (walk IS NOT NULL OR departs >= best.clock)
    LEFT JOIN recurring.best known ON known.station_id = target
    GROUP BY target, known.clock
    HAVING known.clock IS NULL OR offer < known.clock
)
SELECT station_id, clock AS arrival_seconds
FROM best
