-- uses: trailing_days
SELECT network_id, reading_type, ts, value AS observed, coalesce(value, trailing_mean) AS filled
FROM trailing_days
