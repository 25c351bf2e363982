WITH moments AS (
    SELECT network_id, reading_type, ts, avg(reading_value) FILTER (NOT late) AS mean,
        count(*) FILTER (NOT late) AS n_on_time, count(*) FILTER (late) AS n_late
    FROM (SELECT *, received_at > date_trunc('hour', ts) + INTERVAL 3 HOURS AS late FROM station_readings)
    WHERE ts IS NOT NULL AND isfinite(reading_value)
    GROUP BY ALL
)
SELECT network_id, reading_type, date_trunc('hour', ts) AS ts, avg(mean) AS published_mean,
    sum(n_on_time)::BIGINT AS n_on_time, sum(n_late)::BIGINT AS n_late
FROM moments
GROUP BY 1, 2, 3
