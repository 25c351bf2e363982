-- uses: merged_rows
SELECT network_id,
    (wind_speed IS NULL)::INT + 2 * (air_temperature IS NULL)::INT + 4 * (wind_direction IS NULL)::INT
        + 8 * (humidity IS NULL)::INT + 16 * (rainfall IS NULL)::INT AS pattern,
    count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY network_id) AS row_share,
    avg(COLUMNS(* EXCLUDE (network_id, ts)))
FROM merged_rows
GROUP BY 1, 2
