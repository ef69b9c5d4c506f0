WITH timed AS (
    SELECT *, CASE WHEN last_generated >= '2026-01-01' THEN last_generated END AS own_time,
           max(own_time) OVER (PARTITION BY system_id, feed_id ORDER BY snapshot_id) AS newest
    FROM feed_snapshots
)
SELECT system_id, feed_id, count(*) AS n_snapshots, count(*) - count(own_time) AS n_untimed,
       count(own_time) - count(DISTINCT own_time) AS n_repeats,
       count(*) FILTER (own_time < newest) AS n_out_of_order,
       avg(epoch(fetched_at - own_time)) AS mean_lag_seconds,
       max(epoch(fetched_at - own_time)) AS max_lag_seconds
FROM timed
GROUP BY system_id, feed_id
