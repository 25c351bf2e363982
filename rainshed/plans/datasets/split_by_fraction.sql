-- uses: complete_rows
SELECT network_id, ts, row_number() OVER series AS seq_no,
    CASE WHEN row_number() OVER (PARTITION BY network_id ORDER BY ts DESC)
        <= count(*) OVER (PARTITION BY network_id) // 5 THEN 'test' ELSE 'train' END AS split,
    coalesce(epoch(ts - lag(ts) OVER series) / 3600, 0) AS elapsed_time, target
FROM (SELECT *, lead(rainfall) OVER (PARTITION BY network_id ORDER BY ts) AS target FROM complete_rows)
WHERE target IS NOT NULL
WINDOW series AS (PARTITION BY network_id ORDER BY ts)
