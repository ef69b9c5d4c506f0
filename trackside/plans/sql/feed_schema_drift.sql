WITH listed AS (
    SELECT system_id,
           unnest(json_extract(CASE WHEN json_valid(body) THEN body END, '$.trips[*]')) AS t
    FROM feed_messages
),
objects AS (
    SELECT *, count(*) OVER (PARTITION BY system_id) AS n_trips
    FROM listed
    WHERE json_type(t) = 'OBJECT'
),
fields AS (SELECT *, unnest(json_keys(t)) AS field FROM objects)
SELECT system_id, field,
       field IN ('trip_id', 'nyc_train_id', 'start_date', 'route_id', 'direction', 'location',
                 'location_status', 'headsign_text', 'departure_time', 'underway',
                 'train_assigned', 'last_position_update', 'current_stop_sequence_index',
                 'has_delay_alert', 'stop_time_updates') AS declared,
       count(*) AS n_present,
       count(*) FILTER (json_type(t, '/' || field) = 'NULL') AS n_null,
       count(*) FILTER (json_type(t, '/' || field) = 'VARCHAR') AS n_strings,
       max(n_trips) - count(*) AS n_absent
FROM fields
GROUP BY system_id, field
