-- uses: values_on_the_hour, scored_outputs
WITH wet AS (
    SELECT network_id, ts, value,
        lag(ts) OVER (PARTITION BY network_id ORDER BY ts) IS DISTINCT FROM ts - INTERVAL 1 HOUR AS opens
    FROM values_on_the_hour WHERE reading_type = 'rainfall' AND value > 0
), runs AS (
    SELECT *, max(ts) FILTER (opens) OVER (PARTITION BY network_id ORDER BY ts) AS start_ts FROM wet
), events AS (
    SELECT network_id, start_ts, count(*) AS n_hours, sum(value) AS observed_total, max(value) AS observed_peak,
        min(ts) FILTER (value >= peak - 1e-9) AS observed_at
    FROM (SELECT *, max(value) OVER (PARTITION BY network_id, start_ts) AS peak FROM runs)
    GROUP BY ALL
), pairs AS (
    SELECT *, max(prediction) OVER (PARTITION BY network_id, start_ts, model_name) AS peak
    FROM runs JOIN scored_outputs USING (network_id, ts) WHERE prediction IS NOT NULL
)
SELECT network_id, start_ts, model_name, n_hours, observed_total, observed_peak, count(*) AS n_predicted,
    sum(e) AS total_error, max(prediction) AS predicted_peak,
    min(date_diff('hour', observed_at, ts)) FILTER (peak > 0 AND prediction >= peak - 1e-9) AS peak_delay_hours
FROM events JOIN pairs USING (network_id, start_ts)
GROUP BY ALL
