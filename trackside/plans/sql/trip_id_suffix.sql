SELECT *,
       CASE WHEN contains(trip_id, '_') THEN regexp_replace(trip_id, '^[^_]*_', '') END AS id
FROM raw_stop_times
