-- For a backfill in one batch, in which no reading is late.
WITH moments AS (
    SELECT network_id, reading_type, ts, avg(reading_value) AS mean, count(*) AS n
    FROM station_readings
    WHERE isfinite(reading_value) AND ts BETWEEN '1970-01-01' AND received_at + INTERVAL 3 HOURS
    GROUP BY ALL
)
SELECT network_id, reading_type, date_trunc('hour', ts) AS ts, avg(mean) AS reading_value_hourly_mean,
    sum(n)::BIGINT AS n_readings
FROM moments
WHERE date_trunc('hour', ts) + INTERVAL 31 HOURS <= (SELECT max(ts) FROM moments)
GROUP BY ALL
