-- uses: series_values, entry_means
WITH live AS (
    SELECT network_id, reading_type, date_trunc('hour', ts) AS ts, avg(value) AS value
    FROM (SELECT network_id, reading_type, ts, avg(value) AS value FROM entry_means GROUP BY ALL)
    GROUP BY 1, 2, 3
)
SELECT network_id, reading_type, ts, coalesce(live.value, history.value) AS reading_value_hourly_mean,
    CASE WHEN live.ts IS NULL THEN 'kept' WHEN history.ts IS NULL THEN 'inserted' ELSE 'updated' END AS origin
FROM series_values history FULL JOIN live USING (network_id, reading_type, ts)
