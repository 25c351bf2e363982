-- uses: scored_outputs
WITH cases AS (
    SELECT *, if(ts < '2024-01-01', 'train', 'test') AS split, logit + 0 AS threshold
    FROM scored_outputs WHERE isfinite(amount) AND isfinite(logit) AND actual IS NOT NULL
), curve AS (
    SELECT DISTINCT ON (model_name, split, threshold) model_name, split, threshold,
        count(*) FILTER (actual > 0) OVER passing AS true_pos, count(*) FILTER (actual <= 0) OVER passing AS false_pos,
        true_pos / nullif(count(*) FILTER (actual > 0) OVER whole, 0) AS true_pos_rate,
        false_pos / nullif(count(*) FILTER (actual <= 0) OVER whole, 0) AS false_pos_rate,
        sqrt((sum(actual ^ 2) OVER whole + sum((greatest(amount, 0) - actual) ^ 2 - actual ^ 2) OVER passing)
            / count(*) OVER whole) AS rmse
    FROM cases
    WINDOW whole AS (PARTITION BY model_name, split),
        passing AS (PARTITION BY model_name, split ORDER BY threshold DESC)
), gates AS (
    SELECT model_name, max(threshold) AS gate
    FROM (SELECT * FROM curve WHERE split = 'train' QUALIFY rmse <= min(rmse) OVER (PARTITION BY model_name) + 1e-9)
    GROUP BY ALL
)
SELECT curve.*,
    threshold IS NOT DISTINCT FROM min(threshold) FILTER (threshold >= gate) OVER (PARTITION BY model_name, split)
        AS is_chosen
FROM curve LEFT JOIN gates USING (model_name)
