-- uses: api_readings_flatten
SELECT page_id, entry_no, network_id, reading_type, ts, avg(reading_value) AS value
FROM api_readings_flatten
WHERE reading_value IS NOT NULL
GROUP BY ALL
