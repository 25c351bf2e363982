-- uses: complete_rows
WITH indexed AS (
    SELECT *, CASE WHEN ts <= '2024-01-01' THEN 'train' ELSE 'test' END AS split,
        date_diff('hour', min(ts) OVER (PARTITION BY network_id), ts) AS time_idx
    FROM complete_rows
    WHERE ts = date_trunc('hour', ts)
), scales AS (
    SELECT network_id, coalesce(avg(known), 0) AS center,
        CASE WHEN count(DISTINCT known) > 1 THEN stddev_samp(known) ELSE 1 END AS scale
    FROM (SELECT network_id, CASE WHEN split = 'train' THEN rainfall END AS known FROM indexed)
    GROUP BY 1
), steps AS (
    SELECT network_id, split, ts - INTERVAL 2 HOUR AS first_ts, time_idx - 2 AS first_idx, center, scale,
        unnest(generate_series(-24, 2)) AS step
    FROM (SELECT * FROM indexed QUALIFY time_idx >= min(time_idx) OVER (PARTITION BY network_id, split) + 26)
    JOIN scales USING (network_id)
)
SELECT s.network_id, s.split, first_ts AS ts, first_idx AS time_idx, 24 AS encoder_length,
    list(step / 24 ORDER BY step) AS relative_time_idx,
    any_value(center) AS target_center, any_value(scale) AS target_scale,
    list((r.rainfall - center) / scale ORDER BY step) FILTER (step < 0) AS encoder_target,
    list((r.rainfall - center) / scale ORDER BY step) FILTER (step >= 0) AS decoder_target,
    list([r.wind_speed, r.air_temperature, r.wind_direction, r.humidity] ORDER BY step) AS known_features
FROM steps s ASOF JOIN indexed r ON s.network_id = r.network_id AND first_idx + step >= r.time_idx
GROUP BY 1, 2, 3, 4
