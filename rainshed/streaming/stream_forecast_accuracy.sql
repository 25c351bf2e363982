-- uses: scored_outputs
SELECT model_name, ts::DATE AS forecast_date, count(*) AS n_pairs,
    avg(e) AS bias, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM scored_outputs
WHERE e IS NOT NULL
GROUP BY 1, 2
