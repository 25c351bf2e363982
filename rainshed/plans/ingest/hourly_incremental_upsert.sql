-- uses: station_hours
WITH deliveries AS (
    SELECT network_id, reading_type, date_trunc('hour', ts) AS ts,
        CASE WHEN received_at < '2024-01-01' THEN 1 WHEN received_at < '2024-01-05' THEN 2 ELSE 3 END AS delivery
    FROM station_readings
    WHERE isfinite(reading_value)
)
SELECT network_id, reading_type, ts, reading_value_hourly_mean, n_readings,
    min(delivery) AS first_delivery, max(delivery) AS last_delivery
FROM station_hours JOIN deliveries USING (network_id, reading_type, ts)
GROUP BY ALL
