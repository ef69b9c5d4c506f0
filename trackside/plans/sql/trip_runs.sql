SELECT trip_id, start_date, min(route_id) AS route_id,
       min(updated_at) AS first_seen, max(updated_at) AS last_seen,
       min(updated_at) FILTER (underway) AS first_underway,
       max(updated_at) FILTER (underway) AS last_underway,
       count(DISTINCT updated_at) AS n_snapshots, count(DISTINCT location) AS n_locations,
       min(num_stops_left) AS min_stops_left, coalesce(bool_or(has_delay_alert), false) AS had_alert
FROM raw_trips
WHERE trip_id IS NOT NULL AND start_date IS NOT NULL
GROUP BY trip_id, start_date
