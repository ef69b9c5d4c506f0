SELECT updated_at, route_id, count(*) AS n_trips,
       count(*) FILTER (underway) AS n_underway,
       count(*) FILTER (has_delay_alert) AS n_alerts,
       sum(num_stops_left)::BIGINT AS total_stops_left
FROM raw_trips
GROUP BY ALL
