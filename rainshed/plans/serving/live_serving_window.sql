-- uses: live_hourly_frame
WITH steps AS (
    SELECT network_id, ts, lead(rainfall) OVER series AS next_rainfall,
        [wind_speed, air_temperature, wind_direction, humidity, rainfall,
            wind_speed - lag(wind_speed) OVER series, air_temperature - lag(air_temperature) OVER series,
            wind_direction - lag(wind_direction) OVER series, humidity - lag(humidity) OVER series,
            rainfall - lag(rainfall) OVER series]
        || [(month(ts) = k)::DOUBLE FOR k IN range(1, 13)]
        || [(hour(ts) = k)::DOUBLE FOR k IN range(24)] AS step
    FROM live_hourly_frame
    WINDOW series AS (PARTITION BY network_id ORDER BY ts)
), checked AS (
    SELECT network_id, count(ts) AS n_hours, count(ts) FILTER (is_valid) AS n_valid,
        (list(ts ORDER BY ts) FILTER (is_valid))[-24:] AS times,
        (list(step ORDER BY ts) FILTER (is_valid))[-24:] AS x
    FROM (SELECT DISTINCT network_id FROM api_pages)
    LEFT JOIN (SELECT *, list_count(step) = 46 AND next_rainfall IS NOT NULL AS is_valid FROM steps) USING (network_id)
    GROUP BY 1
)
SELECT network_id,
    CASE WHEN n_hours < 24 THEN 'insufficient' WHEN n_valid < 24 THEN 'too_few_valid' ELSE 'ready' END AS status,
    n_hours, n_valid,
    CASE WHEN status = 'ready' THEN times[1] END AS window_start,
    CASE WHEN status = 'ready' THEN times[24] END AS window_end,
    CASE WHEN status = 'ready' THEN x END AS x
FROM checked
