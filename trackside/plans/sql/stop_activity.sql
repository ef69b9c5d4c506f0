SELECT location AS stop_id, count(*) AS n_rows,
       count(*) FILTER (location_status = 'STOPPED_AT') / n_rows AS stopped_share,
       count(*) FILTER (has_delay_alert) / n_rows AS alert_share
FROM raw_trips
WHERE underway AND location IS NOT NULL
GROUP BY location
