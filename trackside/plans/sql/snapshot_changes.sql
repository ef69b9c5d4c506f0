WITH kept AS (
    FROM feed_snapshots
    WHERE feed_id IN ('1', 'A', 'B', 'G', 'J', 'L', 'N', 'SIR') AND last_generated >= '2026-01-01'
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY system_id, feed_id, last_generated)
),
linked AS (
    SELECT *, lag(last_generated) OVER feed AS time_before,
           lead(last_generated) OVER feed AS time_after
    FROM kept
    WINDOW feed AS (PARTITION BY system_id, feed_id ORDER BY last_generated)
),
held AS (
    SELECT system_id, feed_id, time_before, last_generated, time_after, t.trip_id,
           min(t.location) AS location
    FROM (SELECT *, unnest(trips) AS t FROM linked)
    WHERE t.trip_id IS NOT NULL
    GROUP BY ALL
),
earlier AS (SELECT *, last_generated AS previous_updated_at, time_after AS updated_at FROM held),
later AS (SELECT *, time_before AS previous_updated_at, last_generated AS updated_at FROM held)
SELECT system_id, feed_id, updated_at, trip_id, previous_updated_at,
       CASE WHEN earlier.trip_id IS NULL THEN 'appeared'
            WHEN later.trip_id IS NULL THEN 'disappeared'
            WHEN earlier.location IS DISTINCT FROM later.location THEN 'moved' END AS change,
       earlier.location AS old_location, later.location AS new_location
FROM earlier
FULL JOIN later USING (system_id, feed_id, updated_at, previous_updated_at, trip_id)
WHERE change IS NOT NULL AND updated_at IS NOT NULL AND previous_updated_at IS NOT NULL
