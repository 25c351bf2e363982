-- uses: feed_pages, entry_means
WITH recent AS (
    SELECT * FROM feed_pages QUALIFY request_date >= max(request_date) OVER (PARTITION BY network_id) - 1
), moments AS (
    SELECT network_id, reading_type, ts, avg(value) AS value
    FROM entry_means JOIN recent USING (page_id, network_id)
    WHERE fetch_id NOT IN (SELECT fetch_id FROM recent WHERE body IS NULL)
    GROUP BY ALL
), wide AS (
    SELECT network_id, date_trunc('hour', ts) AS ts,
        avg(value) FILTER (reading_type = 'wind_speed') AS wind_speed,
        avg(value) FILTER (reading_type = 'air_temperature') AS air_temperature,
        avg(value) FILTER (reading_type = 'wind_direction') AS wind_direction,
        avg(value) FILTER (reading_type = 'humidity') AS humidity,
        avg(value) FILTER (reading_type = 'rainfall') AS rainfall
    FROM moments
    GROUP BY 1, 2
)
SELECT *
FROM (SELECT network_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM wide GROUP BY 1)
LEFT JOIN wide USING (network_id, ts)
