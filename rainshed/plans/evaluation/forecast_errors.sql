-- uses: scored_outputs
SELECT network_id, model_name, row_number() OVER (PARTITION BY network_id, model_name ORDER BY ts) - 1 AS position,
    ts, actual, prediction, abs(e) AS abs_error
FROM scored_outputs
WHERE e IS NOT NULL
