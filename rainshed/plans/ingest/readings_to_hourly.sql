-- uses: station_hours
SELECT network_id, reading_type, ts, reading_value_hourly_mean, coalesce(n_timestamps, 0) AS n_timestamps
FROM (
    SELECT network_id, reading_type, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM station_hours
    GROUP BY 1, 2
)
LEFT JOIN station_hours USING (network_id, reading_type, ts)
