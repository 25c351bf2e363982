-- uses: merged_rows, merged_cells
SELECT network_id, ts, reading_type AS name, value FROM merged_cells
UNION ALL
SELECT network_id, ts, 'target', lead(rainfall) OVER (PARTITION BY network_id ORDER BY ts) FROM merged_rows
