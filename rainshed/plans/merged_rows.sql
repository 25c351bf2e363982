-- uses: series_values, variables
SELECT network_id, ts,
    max(value) FILTER (reading_type = 'wind_speed') AS wind_speed,
    max(value) FILTER (reading_type = 'air_temperature') AS air_temperature,
    max(value) FILTER (reading_type = 'wind_direction') AS wind_direction,
    max(value) FILTER (reading_type = 'humidity') AS humidity,
    max(value) FILTER (reading_type = 'rainfall') AS rainfall
FROM series_values JOIN variables USING (reading_type)
GROUP BY ALL
