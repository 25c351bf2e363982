SELECT network_id, reading_type, ts, CASE WHEN min(v) = max(v) THEN min(v) ELSE avg(v) END AS value
FROM (
    SELECT *, CASE WHEN isfinite(reading_value_hourly_mean) THEN reading_value_hourly_mean END AS v
    FROM hourly_series
)
GROUP BY ALL
