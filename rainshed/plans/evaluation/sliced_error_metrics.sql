-- uses: scored_outputs
SELECT network_id, model_name, (place // 168)::INT AS slice_no, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) AS n_pairs, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, max(abs(e)) AS max_error
FROM (
    SELECT *, row_number() OVER (PARTITION BY network_id, model_name ORDER BY ts) - 1 AS place
    FROM scored_outputs
    WHERE e IS NOT NULL
)
GROUP BY 1, 2, 3
