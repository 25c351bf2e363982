-- uses: series_values
SELECT cur.network_id, cur.reading_type, cur.ts, cur.value,
    avg(past.value) AS trailing_mean, arg_max(past.value, past.ts) AS trailing_last
FROM series_values cur
LEFT JOIN (
    SELECT *, unnest([ts::DATE, ts::DATE + 1]) AS reaches FROM series_values WHERE value IS NOT NULL
) past
    ON cur.network_id = past.network_id AND cur.reading_type = past.reading_type AND cur.ts::DATE = past.reaches
    AND past.ts < cur.ts AND past.ts > cur.ts - INTERVAL 24 HOURS
GROUP BY ALL
