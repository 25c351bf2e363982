-- uses: values_on_the_hour
WITH centred AS (
    SELECT network_id, reading_type, row_number() OVER (series ORDER BY ts) AS t, count(*) OVER series AS n,
        CASE WHEN min(value) OVER series < max(value) OVER series THEN value - avg(value) OVER series END AS z
    FROM values_on_the_hour
    WINDOW series AS (PARTITION BY network_id, reading_type)
), lags AS (
    SELECT a.network_id, a.reading_type, lag_no::INT AS lag_no, a.n, sum(a.z * b.z) AS product
    FROM (SELECT *, unnest(range(41)) AS lag_no FROM centred) a
    JOIN centred b ON a.network_id = b.network_id AND a.reading_type = b.reading_type AND b.t = a.t + lag_no
    GROUP BY ALL
), ratios AS (
    SELECT * EXCLUDE (product),
        product / first_value(product) OVER (PARTITION BY network_id, reading_type ORDER BY lag_no) AS acf
    FROM lags
)
SELECT *, CASE WHEN acf IS NULL THEN NULL WHEN lag_no = 0 THEN 0
    ELSE 1.959964 * sqrt((1 + 2 * coalesce(sum(acf * acf) FILTER (lag_no > 0) OVER shorter, 0)) / n) END AS band
FROM ratios
WINDOW shorter AS (
    PARTITION BY network_id, reading_type ORDER BY lag_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
