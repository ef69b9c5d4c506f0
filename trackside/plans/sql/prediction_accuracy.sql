WITH predictions AS (
    SELECT trip_id, stop_id, updated_at, max(arrival) AS predicted,
           epoch(max(arrival) - updated_at) AS horizon,
           lead(updated_at) OVER (PARTITION BY trip_id, stop_id ORDER BY updated_at) AS next_at
    FROM raw_stop_time_updates
    WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND arrival IS NOT NULL
    GROUP BY trip_id, stop_id, updated_at
),
last_words AS (FROM predictions WHERE next_at IS NULL OR epoch(next_at - updated_at) > 3600)
SELECT p.stop_id, (floor(p.horizon / 600) * 10)::BIGINT AS horizon_minutes,
       count(*) AS n_predictions,
       avg(epoch(o.predicted - p.predicted)) AS mean_error_seconds,
       avg(abs(epoch(o.predicted - p.predicted))) AS mean_abs_error_seconds
FROM predictions p
ASOF JOIN last_words o
  ON o.trip_id = p.trip_id AND o.stop_id = p.stop_id AND p.updated_at <= o.updated_at
WHERE p.updated_at < o.updated_at AND p.horizon >= 0 AND o.horizon <= 300
GROUP BY ALL
