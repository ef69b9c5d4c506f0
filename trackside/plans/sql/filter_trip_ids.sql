SELECT *
FROM raw_stop_times
WHERE contains(trip_id, '_6')
