WITH RECURSIVE visits AS (
    SELECT DISTINCT trip_id, stop_sequence, coalesce(parent_station, stop_id) AS station_id
    FROM raw_stop_times
    LEFT JOIN raw_stops USING (stop_id)
),
edges AS MATERIALIZED (
    SELECT a.station_id AS source, b.station_id AS target, 1 AS rides
    FROM visits a
    JOIN visits b ON a.trip_id = b.trip_id AND a.stop_sequence < b.stop_sequence
    UNION
    SELECT from_stop_id, to_stop_id, 0 FROM transfers WHERE transfer_type IS DISTINCT FROM 3
),
best (station_id, n_rides) USING KEY (station_id) AS (
    SELECT 'X00', 0
    UNION ALL
    SELECT target, min(best.n_rides + rides)
    FROM best
    JOIN edges ON source = best.station_id
    LEFT JOIN recurring.best known ON known.station_id = target
    WHERE known.n_rides IS NULL OR best.n_rides + rides < known.n_rides
    GROUP BY target
)
FROM best
