WITH usable AS (
    SELECT *,
        CASE WHEN count(DISTINCT station_id) OVER moment > 1
            THEN abs(reading_value - avg(reading_value) OVER moment) END AS deviation,
        count(DISTINCT reading_value) OVER (PARTITION BY network_id, station_id, reading_type, ts) AS n_values
    FROM station_readings
    WHERE ts IS NOT NULL AND isfinite(reading_value)
    WINDOW moment AS (PARTITION BY network_id, reading_type, ts)
), of_usable AS (
    SELECT network_id, station_id, reading_type,
        count(*) - count(DISTINCT ts) AS n_repeated,
        count(DISTINCT ts) FILTER (n_values > 1) AS n_conflicting,
        min(ts) AS first_ts, max(ts) AS last_ts, avg(deviation) AS mean_abs_deviation
    FROM usable
    GROUP BY ALL
), of_all AS (
    SELECT network_id, station_id, reading_type, count(*) AS n_rows, count(*) - count(ts) AS n_no_time,
        count(*) - count(*) FILTER (isfinite(reading_value)) AS n_no_value
    FROM station_readings
    GROUP BY ALL
)
SELECT * REPLACE (coalesce(n_repeated, 0) AS n_repeated, coalesce(n_conflicting, 0) AS n_conflicting)
FROM of_all LEFT JOIN of_usable USING (network_id, station_id, reading_type)
