WITH RECURSIVE edges AS MATERIALIZED (
    SELECT source, target, count(*) AS weight
    FROM (
        SELECT coalesce(parent_station, stop_id) AS source,
               lead(source) OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS target
        FROM (SELECT DISTINCT * FROM raw_stop_times)
        LEFT JOIN raw_stops USING (stop_id)
    )
    WHERE source <> target
    GROUP BY ALL
),
nodes AS MATERIALIZED (
    SELECT station_id, sum(weight)::BIGINT AS out_weight, count(*) OVER () AS n
    FROM (SELECT source AS station_id, weight FROM edges UNION ALL SELECT target, 0 FROM edges)
    GROUP BY station_id
),
-- After 200 steps the error is below 0.85 ** 200, which is less than 1e-14.
steps AS (
    SELECT 0 AS step, station_id, 1 / n AS score, out_weight FROM nodes
    UNION ALL
    SELECT step + 1, station_id,
           0.15::DOUBLE / n + 0.85::DOUBLE * (coalesce(inflow, 0) + coalesce(stranded, 0) / n),
           out_weight
    FROM nodes
    JOIN (
        SELECT step, sum(score) FILTER (out_weight = 0) AS stranded FROM steps GROUP BY step
    ) ON step < 200
    LEFT JOIN (
        SELECT target, sum(score * weight / out_weight) AS inflow
        FROM steps
        JOIN edges ON source = station_id
        GROUP BY target
    ) ON target = station_id
)
SELECT station_id, score, out_weight
FROM steps
WHERE step = 200
