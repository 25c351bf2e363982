-- uses: scored_outputs
SELECT network_id, ts, actual, 1 / (1 + exp(-logit)) AS probability, prediction AS hard_prediction,
    greatest(amount * probability, 0) AS soft_prediction, abs(e) AS hard_error,
    abs(soft_prediction - actual) AS soft_error
FROM scored_outputs
WHERE model_name = 'hurdle' AND isfinite(amount) AND isfinite(logit)
