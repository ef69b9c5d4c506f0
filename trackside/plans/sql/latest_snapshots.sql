WITH newest AS (
    FROM feed_snapshots
    WHERE feed_id IN ('1', 'A', 'B', 'G', 'J', 'L', 'N', 'SIR') AND last_generated IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY system_id, feed_id ORDER BY last_generated DESC, snapshot_id DESC) = 1
)
SELECT system_id, feed_id, snapshot_id, last_generated,
       coalesce(len(trips), 0)::INT AS n_trips,
       epoch(max(last_generated) OVER (PARTITION BY system_id) - last_generated) AS seconds_behind
FROM newest
