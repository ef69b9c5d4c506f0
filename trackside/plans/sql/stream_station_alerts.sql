SELECT time_bucket(INTERVAL 5 MINUTE, updated_at) - to_minutes(slide) AS window_start,
       coalesce(parent_station, location) AS station_id,
       count(*) AS n_rows,
       count(*) FILTER (has_delay_alert) AS n_alerts,
       n_alerts / n_rows AS alert_share
FROM (SELECT *, unnest([0, 5, 10]) AS slide FROM raw_trips)
LEFT JOIN raw_stops ON stop_id = location
WHERE underway AND location IS NOT NULL
GROUP BY window_start, station_id
HAVING n_alerts > 0
