-- uses: series_values, sides
SELECT network_id, split, ts,
    last_value(value IGNORE NULLS) OVER (PARTITION BY network_id, split ORDER BY ts) AS rainfall,
    value IS NULL AS was_filled
FROM series_values JOIN sides ON ts BETWEEN side_start AND side_end
WHERE reading_type = 'rainfall'
QUALIFY rainfall IS NOT NULL
