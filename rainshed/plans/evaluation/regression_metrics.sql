-- uses: scored_outputs
SELECT network_id, model_name, count(*) AS n_pairs, avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(mse) AS rmse,
    CASE WHEN n_pairs = 1 THEN NULL WHEN count(DISTINCT actual) = 1 THEN (mae = 0)::DOUBLE
        ELSE 1 - sum(e * e) / regr_sxx(actual, actual) END AS r2
FROM scored_outputs
WHERE e IS NOT NULL
GROUP BY 1, 2
