-- uses: series_values
SELECT network_id, ts, value AS actual
FROM series_values
WHERE reading_type = 'rainfall' AND value IS NOT NULL
