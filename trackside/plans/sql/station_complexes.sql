WITH RECURSIVE stations AS (SELECT stop_id FROM raw_stops WHERE location_type = 1),
links AS (
    SELECT unnest([from_stop_id, to_stop_id]) AS a, unnest([to_stop_id, from_stop_id]) AS b
    FROM transfers
    WHERE transfer_type IS DISTINCT FROM 3
      AND from_stop_id IN (FROM stations) AND to_stop_id IN (FROM stations)
),
reach AS (
    SELECT stop_id, stop_id AS other FROM stations
    UNION
    SELECT stop_id, b FROM reach JOIN links ON a = other
),
complexes AS (SELECT stop_id, min(other) AS complex_id, count(*) AS n FROM reach GROUP BY stop_id)
SELECT c.stop_id, complex_id, stop_name AS complex_name, n AS n_stations
FROM complexes c
JOIN raw_stops s ON s.stop_id = complex_id
