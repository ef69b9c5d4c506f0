SELECT updated_at, trip_id, start_date, route_id, direction, has_delay_alert,
       stop_id, arrival, departure, epoch(arrival - updated_at) AS seconds_to_arrival
FROM raw_stop_time_updates
JOIN raw_trips USING (updated_at, trip_id)
WHERE underway
