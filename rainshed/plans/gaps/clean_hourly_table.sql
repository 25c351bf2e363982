-- uses: merged_rows
SELECT *
FROM (
    SELECT network_id, ts,
        last_value(COLUMNS(* EXCLUDE (network_id, ts)) IGNORE NULLS) OVER (PARTITION BY network_id ORDER BY ts),
        5 - list_count([wind_speed, air_temperature, wind_direction, humidity, rainfall])::INT AS n_filled
    FROM merged_rows
    WHERE year(ts) <> 2016
)
WHERE COLUMNS(*) IS NOT NULL
