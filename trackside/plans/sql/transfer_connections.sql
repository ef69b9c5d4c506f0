WITH calls AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
                THEN epoch(arrival_time::INTERVAL)::BIGINT END AS arrives,
           CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
                THEN epoch(departure_time::INTERVAL)::BIGINT END AS departs
    FROM raw_stop_times
),
visits AS (
    SELECT calls.*, service_id, coalesce(parent_station, stop_id) AS station_id
    FROM calls
    JOIN timetable_trips USING (trip_id)
    LEFT JOIN raw_stops USING (stop_id)
),
walks AS (
    SELECT from_stop_id, to_stop_id, min(greatest(min_transfer_time, 0))::BIGINT AS walk_seconds
    FROM transfers
    WHERE transfer_type IS DISTINCT FROM 3 AND from_stop_id <> to_stop_id
    GROUP BY ALL
),
waits AS (
    SELECT a.service_id, from_stop_id, to_stop_id, walk_seconds, a.trip_id, a.stop_sequence,
           min(d.departs - a.arrives - walk_seconds) AS wait
    FROM walks
    JOIN visits a ON a.station_id = from_stop_id AND a.arrives IS NOT NULL
    LEFT JOIN visits d ON d.station_id = to_stop_id AND d.service_id = a.service_id
         AND d.trip_id <> a.trip_id AND d.departs >= a.arrives + walk_seconds
    GROUP BY ALL
)
SELECT service_id, from_stop_id, to_stop_id, walk_seconds, count(*) AS n_arrivals,
       count(wait) AS n_connected, avg(wait) AS mean_wait_seconds, max(wait) AS max_wait_seconds
FROM waits
GROUP BY ALL
