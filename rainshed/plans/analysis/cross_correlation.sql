-- uses: cells_with_target
WITH standardised AS (
    SELECT network_id, name, row_number() OVER (series ORDER BY ts) AS t,
        CASE WHEN min(v) OVER series < max(v) OVER series
            THEN (v - avg(v) OVER series) / stddev_pop(v) OVER series END AS z
    FROM (SELECT *, coalesce(value, 0) AS v FROM cells_with_target)
    WINDOW series AS (PARTITION BY network_id, name)
)
SELECT x.network_id, x.name AS feature, lag_no::INT AS lag_no, avg(x.z * y.z) AS ccf
FROM (SELECT *, unnest(range(25)) AS lag_no FROM standardised WHERE name = 'target') y
JOIN standardised x ON x.network_id = y.network_id AND x.t = y.t + lag_no AND x.name <> 'target'
GROUP BY ALL
