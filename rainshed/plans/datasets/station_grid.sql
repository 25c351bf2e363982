-- uses: station_hours, variables
WITH wide AS (
    SELECT network_id, ts,
        max(reading_value_hourly_mean) FILTER (reading_type = 'wind_speed') AS wind_speed,
        max(reading_value_hourly_mean) FILTER (reading_type = 'air_temperature') AS air_temperature,
        max(reading_value_hourly_mean) FILTER (reading_type = 'wind_direction') AS wind_direction,
        max(reading_value_hourly_mean) FILTER (reading_type = 'humidity') AS humidity,
        max(reading_value_hourly_mean) FILTER (reading_type = 'rainfall') AS rainfall
    FROM station_hours JOIN variables USING (reading_type)
    WHERE n_readings > 0
    GROUP BY ALL
)
SELECT *
FROM (SELECT network_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM wide GROUP BY 1)
LEFT JOIN wide USING (network_id, ts)
