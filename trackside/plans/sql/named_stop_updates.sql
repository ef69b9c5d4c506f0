SELECT u.*, s.stop_name, s.location_type
FROM raw_stop_time_updates u
LEFT JOIN raw_stops s ON s.stop_id = u.stop_id
