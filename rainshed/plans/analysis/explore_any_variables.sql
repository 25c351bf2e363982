-- uses: series_values
WITH cells AS (
    SELECT *
    FROM (SELECT DISTINCT network_id, ts FROM series_values)
    JOIN (SELECT DISTINCT network_id, reading_type FROM series_values) USING (network_id)
    LEFT JOIN series_values USING (network_id, reading_type, ts)
), gaps AS (
    SELECT network_id, reading_type, count(*) AS n_rows, count(*) - count(value) AS missing_count
    FROM cells GROUP BY ALL
), filled AS (
    SELECT *, last_value(value IGNORE NULLS) OVER (PARTITION BY network_id, reading_type ORDER BY ts) AS x
    FROM cells WHERE year(ts) != 2016
), clean AS (
    SELECT *, lead(x) OVER (PARTITION BY network_id, reading_type ORDER BY ts) AS y
    FROM (SELECT * FROM filled QUALIFY bool_and(x IS NOT NULL) OVER (PARTITION BY network_id, ts))
), pairs AS (
    SELECT network_id, a.reading_type AS feature, b.reading_type AS target_variable, count(*) AS n_clean,
        count(*) - count(a.value) AS n_filled,
        CASE WHEN max(a.x + 0 * b.y) - min(a.x + 0 * b.y) >= 1e-9 AND max(b.y) - min(b.y) >= 1e-9
            THEN corr(a.x, b.y) END AS correlation
    FROM clean a JOIN clean b USING (network_id, ts)
    GROUP BY ALL
)
SELECT network_id, feature, target_variable, n_rows, missing_count, coalesce(n_clean, 0) AS n_clean,
    coalesce(n_filled, 0) AS n_filled, correlation
FROM (SELECT *, reading_type AS feature FROM gaps)
JOIN (SELECT network_id, reading_type AS target_variable FROM gaps) USING (network_id)
LEFT JOIN pairs USING (network_id, feature, target_variable)
