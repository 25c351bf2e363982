WITH points AS (
    SELECT network_id, station_id, reading_type, ts,
        avg(reading_value) FILTER (isfinite(reading_value)) AS reading_value,
        epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY network_id, station_id, reading_type ORDER BY ts)) AS gap
    FROM station_readings
    WHERE ts IS NOT NULL
    GROUP BY 1, 2, 3, 4
), sensors AS (
    SELECT network_id, station_id, reading_type, min(ts) AS first_ts, max(ts) AS last_ts,
        count(*) >= 3 AND count(DISTINCT gap) = 1 AS inferred,
        CASE WHEN inferred THEN min(gap) ELSE 3600000000 END AS step
    FROM points
    GROUP BY 1, 2, 3
), grid AS (
    SELECT *, unnest(generate_series(first_ts, last_ts, to_microseconds(step))) AS ts FROM sensors
)
SELECT network_id, station_id, reading_type, ts, step / 1e6 AS step_seconds, inferred, reading_value
FROM grid LEFT JOIN points USING (network_id, station_id, reading_type, ts)
