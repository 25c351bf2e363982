-- uses: timestamp_means
SELECT network_id, reading_type, date_trunc('hour', ts) AS ts,
    avg(reading_value_mean) AS reading_value_hourly_mean,
    count(reading_value_mean) AS n_timestamps,
    sum(n_values)::BIGINT AS n_readings
FROM timestamp_means
GROUP BY 1, 2, 3
