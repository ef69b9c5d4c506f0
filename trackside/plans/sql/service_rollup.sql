SELECT (3 - grouping(day) - grouping(route_id) - grouping(direction))::INT AS level,
       day, route_id, direction, count(*) AS n_rows,
       count(DISTINCT (trip_id, start_date)) FILTER (trip_id IS NOT NULL AND start_date IS NOT NULL)
           AS n_runs,
       count(*) FILTER (location_status = 'STOPPED_AT') AS n_stopped,
       count(*) FILTER (has_delay_alert) / count(*) AS alert_share
FROM (SELECT *, updated_at::DATE AS day FROM raw_trips WHERE underway)
GROUP BY ROLLUP (day, route_id, direction)
HAVING count(*) > 0
