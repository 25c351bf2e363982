-- uses: complete_rows
WITH scales AS (
    SELECT network_id, avg(rainfall) AS target_center,
        CASE WHEN count(DISTINCT rainfall) > 1 THEN stddev_samp(rainfall) ELSE 1 END AS target_scale
    FROM complete_rows
    WHERE ts <= '2024-01-01'
    GROUP BY 1
)
SELECT network_id, ts, floor(epoch(ts - min(ts) OVER series) / 3600)::BIGINT AS time_idx,
    coalesce(epoch(ts - lag(ts) OVER series) / 3600, 0) AS elapsed_time,
    CASE WHEN ts <= '2024-01-01' THEN 'train' ELSE 'test' END AS split,
    rainfall, target_center, target_scale, (rainfall - target_center) / target_scale AS rainfall_scaled
FROM complete_rows LEFT JOIN scales USING (network_id)
WINDOW series AS (PARTITION BY network_id ORDER BY ts)
