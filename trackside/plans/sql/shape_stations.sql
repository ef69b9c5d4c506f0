SELECT shapes.*, stop_id, stop_name
FROM shapes
JOIN raw_stops
  ON stop_lat IS NOT DISTINCT FROM shape_pt_lat AND stop_lon IS NOT DISTINCT FROM shape_pt_lon
WHERE location_type = 1
