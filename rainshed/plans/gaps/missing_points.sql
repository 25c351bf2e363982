-- uses: merged_cells
SELECT network_id, reading_type, ts,
    coalesce(min(value) OVER (PARTITION BY network_id, reading_type), 0) AS baseline
FROM merged_cells
QUALIFY value IS NULL
