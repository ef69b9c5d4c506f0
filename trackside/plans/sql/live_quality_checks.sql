WITH checked AS (
    SELECT updated_at::DATE AS day,
           trip_id IS NULL OR start_date IS NULL OR route_id IS NULL AS missing_id,
           direction IS NULL OR direction NOT IN ('N', 'S') AS bad_direction,
           underway AND location IS NULL AS no_location,
           underway AND last_position_update > updated_at AS future_position,
           row_number() OVER (PARTITION BY t) > 1 AS repeated_row,
           trip_id IS NOT NULL AND count(*) OVER (PARTITION BY t)
               < count(*) OVER (PARTITION BY updated_at, trip_id) AS conflicting_row
    FROM raw_trips t
)
SELECT day, rule, count(*) AS n_rows, count(*) FILTER (failed) AS n_failed
FROM checked UNPIVOT INCLUDE NULLS (failed FOR rule IN (COLUMNS(* EXCLUDE (day))))
GROUP BY ALL
