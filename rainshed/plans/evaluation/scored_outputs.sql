-- uses: observed_rainfall
SELECT *,
    CASE WHEN NOT coalesce(isfinite(amount), false) THEN NULL
        WHEN NOT coalesce(isfinite(logit), false) THEN amount
        WHEN logit > 0 THEN greatest(amount, 0) ELSE 0 END AS prediction,
    prediction - actual AS e
FROM (
    SELECT * FROM model_outputs
    QUALIFY row_number() OVER (PARTITION BY network_id, model_name, ts ORDER BY output_id DESC) = 1
)
LEFT JOIN observed_rainfall USING (network_id, ts)
