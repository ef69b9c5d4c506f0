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
edges AS (
    SELECT coalesce(parent_station, stop_id) AS source,
           lead(coalesce(parent_station, stop_id)) OVER trip AS target,
           lead(arrives) OVER trip - departs AS duration
    FROM calls
    LEFT JOIN raw_stops USING (stop_id)
    WINDOW trip AS (PARTITION BY trip_id ORDER BY stop_sequence)
    QUALIFY duration >= 0
    UNION
    FROM walks
),
best (station_id, seconds) USING KEY (station_id) AS (
    SELECT 'X00', 0::BIGINT
    UNION ALL
    SELECT target, min(best.seconds + duration)
    FROM best
    JOIN edges ON source = best.station_id
    LEFT JOIN recurring.best known ON known.station_id = target
    WHERE known.seconds IS NULL OR best.seconds + duration < known.seconds
    GROUP BY target
)
FROM best
