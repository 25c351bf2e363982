-- uses: merged_rows
SELECT * FROM merged_rows
WHERE wind_speed + air_temperature + wind_direction + humidity + rainfall IS NOT NULL
