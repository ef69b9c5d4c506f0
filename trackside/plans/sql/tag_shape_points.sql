SELECT p.*, s.*
FROM shapes p
LEFT JOIN (FROM raw_stops WHERE location_type = 1) s
  ON stop_lat IS NOT DISTINCT FROM shape_pt_lat AND stop_lon IS NOT DISTINCT FROM shape_pt_lon
