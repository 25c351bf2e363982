-- uses: series_values
SELECT network_id, reading_type, count(*)::INT AS n_values,
    CASE WHEN count(*) = 24 THEN 'ready' ELSE 'insufficient' END AS status,
    list(ts ORDER BY ts) AS buffer_times, list(value ORDER BY ts) AS buffer_values
FROM (
    SELECT * FROM series_values
    WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY network_id, reading_type ORDER BY ts DESC) <= 24
)
GROUP BY 1, 2
