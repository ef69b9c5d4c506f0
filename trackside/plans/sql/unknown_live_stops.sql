SELECT stop_id, count(*) FILTER (is_location) AS n_locations,
       count(*) FILTER (NOT is_location) AS n_updates, count(DISTINCT trip_id) AS n_trip_ids,
       min(updated_at) AS first_seen, max(updated_at) AS last_seen
FROM (
    SELECT location AS stop_id, trip_id, updated_at, true AS is_location FROM raw_trips
    UNION ALL
    SELECT stop_id, trip_id, updated_at, false FROM raw_stop_time_updates
)
WHERE stop_id IS NOT NULL AND stop_id NOT IN (SELECT stop_id FROM raw_stops)
GROUP BY stop_id
