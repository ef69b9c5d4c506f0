WITH documents AS (
    SELECT message_id, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM feed_messages
),
listed AS (
    SELECT message_id,
           (generate_subscripts(json_extract(doc, '$.trips[*]'), 1) - 1)::INT AS trip_position,
           doc ->> 'feed_id' AS feed_id,
           try_strptime(doc ->> 'last_generated', '%Y-%m-%dT%H:%M:%S') AS updated_at,
           unnest(json_extract(doc, '$.trips[*]')) AS t
    FROM documents
)
SELECT * EXCLUDE (t),
       t ->> 'trip_id' AS trip_id,
       t ->> 'nyc_train_id' AS nyc_train_id,
       try_strptime(t ->> 'start_date', '%Y-%m-%d')::DATE AS start_date,
       t ->> 'route_id' AS route_id,
       t ->> 'direction' AS direction,
       t ->> 'location' AS location,
       t ->> 'location_status' AS location_status,
       t ->> 'headsign_text' AS headsign_text,
       try_strptime(t ->> 'departure_time', '%Y-%m-%dT%H:%M:%S') AS departure_time,
       try_cast(t ->> 'underway' AS BOOLEAN) AS underway,
       try_cast(t ->> 'train_assigned' AS BOOLEAN) AS train_assigned,
       try_strptime(t ->> 'last_position_update', '%Y-%m-%dT%H:%M:%S') AS last_position_update,
       try_cast(t ->> 'current_stop_sequence_index' AS INT) AS current_stop_sequence_index,
       coalesce(json_array_length(t, '$.stop_time_updates'), 0)::INT AS num_stops_left,
       try_cast(t ->> 'has_delay_alert' AS BOOLEAN) AS has_delay_alert
FROM listed
WHERE updated_at IS NOT NULL
