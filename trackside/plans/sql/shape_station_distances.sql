WITH points AS (
    SELECT *, lag(lat) OVER shape AS lat_before, lag(lon) OVER shape AS lon_before
    FROM (
        SELECT DISTINCT shape_id, shape_pt_sequence, shape_pt_lat AS lat, shape_pt_lon AS lon
        FROM shapes
        WHERE abs(shape_pt_lat) <= 90 AND abs(shape_pt_lon) <= 180
    )
    WINDOW shape AS (PARTITION BY shape_id ORDER BY shape_pt_sequence)
),
measured AS (
    SELECT *, coalesce(sum(2 * 6371000 * asin(sqrt(
                  sin(radians(lat - lat_before) / 2) ** 2
                  + cos(radians(lat)) * cos(radians(lat_before))
                    * sin(radians(lon - lon_before) / 2) ** 2
              ))) OVER (PARTITION BY shape_id ORDER BY shape_pt_sequence), 0) AS metres_along
    FROM points
),
stations AS (
    FROM raw_stops
    WHERE location_type = 1
    QUALIFY stop_id = min(stop_id) OVER (PARTITION BY stop_lat, stop_lon)
)
SELECT shape_id, shape_pt_sequence, (row_number() OVER along)::INT AS station_number,
       stop_id, stop_name, metres_along,
       metres_along - lag(metres_along) OVER along AS metres_from_previous
FROM measured
JOIN stations ON stop_lat = lat AND stop_lon = lon
WINDOW along AS (PARTITION BY shape_id ORDER BY shape_pt_sequence)
