-- uses: series_values
WITH aligned AS (
    SELECT *, TIMESTAMP '2023-12-31 16:00:00' + to_minutes(coalesce(utc_offset_minutes, 0)) AS local_split
    FROM series_values LEFT JOIN networks USING (network_id)
)
SELECT network_id, reading_type, 'train' AS split, ts, local_split, value AS reading_value_hourly_mean
FROM aligned WHERE ts <= local_split
UNION ALL
SELECT network_id, reading_type, 'test', ts, local_split, value FROM aligned WHERE ts >= local_split
