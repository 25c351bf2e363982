-- uses: labelled_rows
WITH steps AS (
    SELECT *,
        [wind_speed, air_temperature, wind_direction, humidity, rainfall, wind_speed_delta,
            air_temperature_delta, wind_direction_delta, humidity_delta, rainfall_delta]
        || [(month(ts) = k)::DOUBLE FOR k IN range(1, 13)]
        || [(hour(ts) = k)::DOUBLE FOR k IN range(24)] AS step
    FROM labelled_rows
)
SELECT network_id, split, ts, min(ts) OVER frame AS start_ts, list(step::FLOAT[]) OVER frame AS x,
    list(elapsed_time::FLOAT) OVER frame AS elapsed_times, target, occurrence
FROM steps
WINDOW frame AS (PARTITION BY network_id, split ORDER BY ts ROWS 23 PRECEDING)
QUALIFY count(*) OVER frame = 24
