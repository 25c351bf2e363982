-- uses: scored_outputs
SELECT model_name, count(*) AS n_pairs, count(DISTINCT network_id) AS n_networks,
    avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
    avg(((logit > 0) = (actual > 0))::INT) FILTER (isfinite(logit)) AS accuracy,
    row_number() OVER (ORDER BY rmse, model_name)::INT AS rmse_rank
FROM scored_outputs
WHERE e IS NOT NULL AND ts >= '2024-01-01'
GROUP BY 1
