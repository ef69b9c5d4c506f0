WITH heard AS (
    SELECT system_id, feed_id, fetched_at AS last_heard_at,
           fetched_at + INTERVAL 600 SECOND AS raised_at,
           lead(fetched_at) OVER (PARTITION BY system_id, feed_id ORDER BY fetched_at)
               AS cleared_at,
           max(fetched_at) OVER () - INTERVAL 60 SECOND AS clock
    FROM feed_snapshots
    WHERE feed_id IN ('1', 'A', 'B', 'G', 'J', 'L', 'N', 'SIR')
)
SELECT * EXCLUDE (clock), cleared_at IS NULL AS active
FROM heard
WHERE coalesce(cleared_at, clock) > raised_at
