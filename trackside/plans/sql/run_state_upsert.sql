WITH observed AS (
    SELECT trip_id, start_date, updated_at, location, num_stops_left, true AS in_history
    FROM raw_trips
    UNION ALL
    SELECT t.trip_id, t.start_date, last_generated, t.location,
           coalesce(len(t.stop_time_updates), 0)::INT, false
    FROM (SELECT last_generated, unnest(trips) AS t FROM feed_snapshots)
    WHERE last_generated IS NOT NULL
),
states AS (
    SELECT trip_id, start_date,
           min(updated_at) OVER (PARTITION BY trip_id, start_date, merged) AS first_seen,
           updated_at, location, num_stops_left, merged
    FROM (
        SELECT *, true AS merged FROM observed
        UNION ALL
        SELECT *, false FROM observed WHERE in_history
    )
    WHERE trip_id IS NOT NULL AND start_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, start_date, merged
        ORDER BY updated_at DESC, num_stops_left, location NULLS LAST) = 1
)
SELECT n.* EXCLUDE (merged),
       CASE WHEN o.trip_id IS NULL THEN 'inserted'
            WHEN n.first_seen = o.first_seen AND n.updated_at = o.updated_at
                 AND n.num_stops_left = o.num_stops_left
                 AND n.location IS NOT DISTINCT FROM o.location THEN 'unchanged'
            ELSE 'updated' END AS change
FROM states n
LEFT JOIN states o ON o.trip_id = n.trip_id AND o.start_date = n.start_date AND NOT o.merged
WHERE n.merged
