-- uses: observed_rainfall
SELECT coalesce(climate_zone, 'unknown') AS climate_zone,
    CASE WHEN grain LIKE 'month%' THEN month(ts) ELSE -1 END::INT AS month_no,
    CASE WHEN grain LIKE '%hour' THEN hour(ts) ELSE -1 END::INT AS hour_no,
    grain, count(*) AS n_values, avg(actual) AS mean_rainfall, max(actual) AS max_rainfall,
    avg((actual > 0)::INT) AS wet_share, avg(actual) FILTER (actual > 0) AS wet_mean
FROM (SELECT *, unnest(['month_hour', 'month', 'hour', 'all']) AS grain FROM observed_rainfall)
LEFT JOIN networks USING (network_id)
GROUP BY 1, 2, 3, 4
