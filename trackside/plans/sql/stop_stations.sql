WITH RECURSIVE below AS (
    SELECT stop_id, stop_id AS station_id, stop_name AS station_name, 0 AS depth
    FROM raw_stops
    WHERE location_type = 1
    UNION ALL
    SELECT child.stop_id, station_id, station_name, depth + 1
    FROM below
    JOIN raw_stops child ON child.parent_station = below.stop_id
    WHERE child.location_type IS DISTINCT FROM 1
)
SELECT stop_id, station_id, station_name, depth
FROM raw_stops
LEFT JOIN below USING (stop_id)
