-- uses: cells_with_target
SELECT network_id, a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS n_pairs,
    CASE WHEN count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
        AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1
        THEN corr(a.value, b.value) END AS correlation
FROM cells_with_target a JOIN cells_with_target b USING (network_id, ts)
GROUP BY 1, 2, 3
