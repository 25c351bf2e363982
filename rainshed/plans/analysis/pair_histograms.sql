-- uses: cells_with_target
WITH binned AS (
    SELECT network_id, ts, name, min(value) OVER series AS lo, max(value) OVER series AS hi,
        CASE WHEN hi = lo THEN 0 ELSE least(floor(10 * (value - lo) / (hi - lo)), 9) END::INT AS bin
    FROM (SELECT * FROM cells_with_target QUALIFY count(value) OVER (PARTITION BY network_id, ts) = 6)
    WINDOW series AS (PARTITION BY network_id, name)
)
SELECT network_id, a.name AS column_a, b.name AS column_b, a.bin AS bin_a, b.bin AS bin_b, count(*) AS n_rows
FROM binned a JOIN binned b USING (network_id, ts)
WHERE a.name <= b.name
GROUP BY ALL
