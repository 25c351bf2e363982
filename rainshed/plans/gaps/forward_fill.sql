WITH points AS (
    SELECT network_id, station_id, reading_type, ts, avg(reading_value) FILTER (isfinite(reading_value)) AS observed
    FROM station_readings
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT points.*, known.observed AS filled, known.ts AS value_ts
FROM points
ASOF LEFT JOIN (SELECT * FROM points WHERE observed IS NOT NULL) known
    USING (network_id, station_id, reading_type, ts)
