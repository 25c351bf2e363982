-- uses: complete_rows, sides
WITH labelled AS (
    SELECT *, epoch(ts - lag(ts) OVER series) / 3600 AS elapsed_time,
        lead(rainfall) OVER series AS target, (target > 0)::INT AS occurrence,
        wind_speed - lag(wind_speed) OVER series AS wind_speed_delta,
        air_temperature - lag(air_temperature) OVER series AS air_temperature_delta,
        wind_direction - lag(wind_direction) OVER series AS wind_direction_delta,
        humidity - lag(humidity) OVER series AS humidity_delta,
        rainfall - lag(rainfall) OVER series AS rainfall_delta
    FROM complete_rows
    WINDOW series AS (PARTITION BY network_id ORDER BY ts)
)
SELECT network_id, split, labelled.* EXCLUDE (network_id)
FROM labelled JOIN sides ON ts BETWEEN side_start AND side_end
WHERE elapsed_time IS NOT NULL AND target IS NOT NULL
