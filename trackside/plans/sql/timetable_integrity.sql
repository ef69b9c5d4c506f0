WITH calls AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
                THEN epoch(arrival_time::INTERVAL)::BIGINT END AS arrives,
           CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
                THEN epoch(departure_time::INTERVAL)::BIGINT END AS departs
    FROM raw_stop_times
),
clocks AS (
    SELECT trip_id, stop_sequence, unnest([0, 1]) AS side, unnest([arrives, departs]) AS clock
    FROM calls
),
findings (rule, id) AS (
    SELECT 'unknown_stop', stop_id FROM calls ANTI JOIN raw_stops USING (stop_id)
    UNION ALL
    SELECT 'unknown_trip', trip_id FROM calls ANTI JOIN timetable_trips USING (trip_id)
    UNION ALL
    SELECT 'unknown_shape', shape_id FROM timetable_trips ANTI JOIN shapes USING (shape_id)
    UNION ALL
    SELECT 'unknown_parent', child.parent_station
    FROM raw_stops child
    ANTI JOIN raw_stops parent ON parent.stop_id = child.parent_station
    UNION ALL
    SELECT 'unknown_transfer_stop', stop_id
    FROM (SELECT unnest([from_stop_id, to_stop_id]) AS stop_id FROM transfers)
    ANTI JOIN raw_stops USING (stop_id)
    UNION ALL
    SELECT 'short_trip', trip_id
    FROM timetable_trips
    LEFT JOIN calls USING (trip_id)
    GROUP BY trip_id
    HAVING count(stop_sequence) < 2
    UNION ALL
    SELECT 'bad_clock', trip_id
    FROM calls
    WHERE arrival_time IS NOT NULL AND arrives IS NULL
       OR departure_time IS NOT NULL AND departs IS NULL
    UNION ALL
    SELECT 'backward_time', trip_id
    FROM clocks
    WHERE clock IS NOT NULL
    QUALIFY clock < lag(clock) OVER (PARTITION BY trip_id ORDER BY stop_sequence, side)
)
SELECT DISTINCT rule, id
FROM findings
WHERE id IS NOT NULL
