-- uses: complete_rows
WITH indexed AS (
    SELECT *, CASE WHEN ts <= '2024-01-01' THEN 'train' ELSE 'test' END AS split,
        date_diff('hour', min(ts) OVER (PARTITION BY network_id), ts) AS time_idx
    FROM complete_rows
    WHERE ts = date_trunc('hour', ts)
), steps AS (
    SELECT *, unnest(generate_series(time_idx - 24, time_idx)) AS step
    FROM (SELECT * FROM indexed QUALIFY time_idx >= min(time_idx) OVER (PARTITION BY network_id, split) + 24)
)
SELECT s.network_id, s.ts, s.split, s.time_idx,
    count(*) FILTER (r.time_idx < step)::INT AS n_bridged,
    list(r.rainfall ORDER BY step) FILTER (step < s.time_idx) AS encoder_rainfall,
    list([r.wind_speed, r.air_temperature, r.wind_direction, r.humidity] ORDER BY step) AS known_features,
    any_value(s.rainfall) AS decoder_rainfall
FROM steps s ASOF JOIN indexed r ON s.network_id = r.network_id AND step >= r.time_idx
GROUP BY 1, 2, 3, 4
