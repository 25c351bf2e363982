-- uses: trailing_days
SELECT network_id, reading_type, count(*) AS n_trials,
    avg(abs(trailing_last - value)) AS ffill_mae, sqrt(avg((trailing_last - value) ** 2)) AS ffill_rmse,
    avg(abs(trailing_mean - value)) AS rolling_mae, sqrt(avg((trailing_mean - value) ** 2)) AS rolling_rmse,
    CASE WHEN rolling_rmse < ffill_rmse - 1e-9 THEN 'rolling_mean' ELSE 'ffill' END AS better
FROM trailing_days
WHERE value IS NOT NULL AND trailing_mean IS NOT NULL
GROUP BY 1, 2
