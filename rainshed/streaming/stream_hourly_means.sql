-- uses: station_hours
SELECT * FROM station_hours WHERE n_readings > 0
