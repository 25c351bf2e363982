-- uses: merged_rows
SELECT *
FROM merged_rows UNPIVOT INCLUDE NULLS (
    value FOR reading_type IN (wind_speed, air_temperature, wind_direction, humidity, rainfall)
)
