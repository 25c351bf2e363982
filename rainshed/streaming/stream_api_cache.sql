-- uses: api_readings_flatten, feed_pages
SELECT network_id, reading_type, station_code, ts, reading_value, page_id, fetched_at
FROM api_readings_flatten JOIN feed_pages USING (page_id, network_id)
WHERE station_code IS NOT NULL AND reading_value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY network_id, reading_type, station_code, ts
    ORDER BY fetched_at DESC, page_id DESC, reading_value DESC
) = 1
