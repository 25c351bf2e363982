-- uses: station_hours
SELECT network_id, reading_type,
    ts + INTERVAL 1 HOUR AS start_ts,
    lead(ts) OVER (PARTITION BY network_id, reading_type ORDER BY ts) - INTERVAL 1 HOUR AS end_ts,
    date_diff('hour', start_ts, end_ts) + 1 AS n_hours,
    greatest(0, n_hours - 23) AS n_unfillable
FROM station_hours
WHERE n_readings > 0
QUALIFY n_hours > 0
