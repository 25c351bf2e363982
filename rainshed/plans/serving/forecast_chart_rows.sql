-- uses: observed_rainfall, scored_outputs
SELECT network_id, ts, actual AS rainfall, 'Actual' AS row_source
FROM observed_rainfall
QUALIFY row_number() OVER (PARTITION BY network_id ORDER BY ts DESC) <= 4
UNION ALL
SELECT network_id, ts, round(greatest(0, amount / (1 + exp(-logit))), 3), 'Predicted'
FROM (SELECT network_id, max(ts) + INTERVAL 1 HOUR AS ts FROM observed_rainfall GROUP BY 1)
JOIN scored_outputs USING (network_id, ts)
WHERE model_name = 'hurdle' AND isfinite(amount) AND isfinite(logit)
