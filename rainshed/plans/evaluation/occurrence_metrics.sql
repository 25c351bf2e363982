-- uses: scored_outputs, sides
SELECT network_id, model_name, split, count(*) AS n_cases,
    count(*) FILTER (logit > 0 AND actual > 0) AS true_pos,
    count(*) FILTER (logit > 0 AND actual <= 0) AS false_pos,
    count(*) FILTER (logit <= 0 AND actual <= 0) AS true_neg,
    count(*) FILTER (logit <= 0 AND actual > 0) AS false_neg,
    (true_pos + true_neg) / n_cases AS accuracy,
    avg(CASE WHEN logit > 40 THEN logit ELSE ln(1 + exp(logit)) END - (actual > 0)::INT * logit) AS log_loss
FROM scored_outputs JOIN sides ON ts BETWEEN side_start AND side_end
WHERE isfinite(logit) AND actual IS NOT NULL
GROUP BY 1, 2, 3
