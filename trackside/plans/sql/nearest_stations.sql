WITH points AS (SELECT DISTINCT * FROM shapes),
near AS (
    SELECT shape_id, shape_pt_sequence, stop_id, stop_name,
           2 * 6371000 * asin(sqrt(
               sin(radians(stop_lat - shape_pt_lat) / 2) ** 2
               + cos(radians(stop_lat)) * cos(radians(shape_pt_lat))
                 * sin(radians(stop_lon - shape_pt_lon) / 2) ** 2
           )) AS metres
    FROM points
    -- A thousandth of a degree of latitude is 111 metres.
    JOIN raw_stops ON stop_lat BETWEEN shape_pt_lat - 0.001 AND shape_pt_lat + 0.001
    WHERE location_type = 1 AND abs(stop_lat) <= 90 AND abs(stop_lon) <= 180
      AND abs(shape_pt_lat) <= 90 AND abs(shape_pt_lon) <= 180
)
SELECT shape_id, shape_pt_sequence, stop_id, stop_name, metres
FROM points
LEFT JOIN (FROM near WHERE metres <= 100) USING (shape_id, shape_pt_sequence)
QUALIFY row_number() OVER (PARTITION BY shape_id, shape_pt_sequence ORDER BY metres, stop_id) = 1
