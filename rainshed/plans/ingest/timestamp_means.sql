SELECT network_id, reading_type, ts,
    avg(reading_value) FILTER (isfinite(reading_value)) AS reading_value_mean,
    count(*) FILTER (isfinite(reading_value)) AS n_values
FROM station_readings
WHERE ts IS NOT NULL
GROUP BY ALL
