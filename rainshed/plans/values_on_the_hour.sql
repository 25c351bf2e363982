-- uses: series_values
SELECT * FROM series_values WHERE value IS NOT NULL AND ts = date_trunc('hour', ts)
