-- uses: station_grid
SELECT * EXCLUDE (n_own),
    (list_count([wind_speed, air_temperature, wind_direction, humidity, rainfall]) - n_own)::INT AS n_filled
FROM (
    SELECT network_id, ts,
        last_value(COLUMNS(* EXCLUDE (network_id, ts)) IGNORE NULLS) OVER (PARTITION BY network_id ORDER BY ts),
        list_count([wind_speed, air_temperature, wind_direction, humidity, rainfall]) AS n_own
    FROM station_grid
)
