SELECT strftime(window_start, '%Y-%m-%d-%H:%M') AS window_key, window_start,
       window_start + INTERVAL 5 MINUTE AS window_end, count(updated_at) AS n_rows
FROM range(TIMESTAMP '2026-01-01', TIMESTAMP '2026-01-04', INTERVAL 5 MINUTE) w (window_start)
LEFT JOIN raw_trips ON time_bucket(INTERVAL 5 MINUTE, updated_at) = window_start
GROUP BY window_start
