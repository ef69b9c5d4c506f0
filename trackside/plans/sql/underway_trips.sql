SELECT * EXCLUDE (nyc_train_id, headsign_text)
FROM raw_trips
WHERE underway
