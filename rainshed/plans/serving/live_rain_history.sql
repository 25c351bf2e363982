-- uses: live_hourly_frame
SELECT network_id, count(*)::INT AS n_records,
    list({'ts_text': strftime(ts, '%Y-%m-%d %H:%M:%S'), 'rainfall': rainfall} ORDER BY ts) AS rainfall_history
FROM live_hourly_frame
WHERE rainfall IS NOT NULL
GROUP BY 1
