SELECT system_id, feed_id,
       lag(last_generated) OVER (PARTITION BY system_id, feed_id ORDER BY last_generated)
           AS gap_start,
       last_generated AS gap_end, epoch(gap_end - gap_start) AS gap_seconds
FROM feed_snapshots
WHERE feed_id IN ('1', 'A', 'B', 'G', 'J', 'L', 'N', 'SIR') AND last_generated >= '2026-01-01'
QUALIFY gap_seconds > 600
