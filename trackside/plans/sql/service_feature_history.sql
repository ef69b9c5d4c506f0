WITH counts AS (
    SELECT route_id, time_bucket(INTERVAL 5 MINUTE, updated_at) AS window_start,
           count(DISTINCT trip_id) FILTER (underway) AS n_underway,
           count(DISTINCT trip_id) FILTER (has_delay_alert) AS n_alerts
    FROM raw_trips
    WHERE route_id IS NOT NULL
    GROUP BY ALL
),
lags AS (SELECT *, unnest(list_append(range(0, 60, 5), 1440)) AS back FROM counts)
SELECT l.route_id, l.window_start, l.n_underway, l.n_alerts,
       coalesce(max(p.n_underway) FILTER (back = 5), 0) AS underway_previous,
       coalesce(max(p.n_underway) FILTER (back = 1440), 0) AS underway_day_before,
       sum(p.n_underway) FILTER (back < 60) / 12 AS underway_hour_mean,
       sum(p.n_alerts) FILTER (back < 60) / 12 AS alerts_hour_mean
FROM lags l
JOIN counts p ON p.route_id = l.route_id AND p.window_start = l.window_start - to_minutes(back)
GROUP BY ALL
