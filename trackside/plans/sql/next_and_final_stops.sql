WITH ends AS (
    SELECT updated_at, trip_id,
           first(stop_id ORDER BY due, stop_id) AS next_stop_id, min(due) AS next_time,
           last(stop_id ORDER BY due, stop_id) AS final_stop_id, max(due) AS final_time
    FROM (SELECT *, coalesce(arrival, departure) AS due FROM raw_stop_time_updates)
    SEMI JOIN (FROM raw_trips WHERE underway) USING (updated_at, trip_id)
    WHERE due IS NOT NULL AND stop_id IS NOT NULL
    GROUP BY ALL
)
SELECT updated_at, trip_id, next_stop_id, n.stop_name AS next_stop_name, next_time,
       final_stop_id, f.stop_name AS final_stop_name, final_time,
       epoch(final_time - updated_at) AS seconds_to_go
FROM ends
LEFT JOIN raw_stops n ON n.stop_id = next_stop_id
LEFT JOIN raw_stops f ON f.stop_id = final_stop_id
