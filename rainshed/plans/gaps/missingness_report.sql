-- uses: merged_cells
SELECT network_id, reading_type, count(*) AS n_rows, count(*) - count(value) AS missing_count,
    round_even(10000 * missing_count / n_rows, 0) / 100 AS missing_pct,
    row_number() OVER (PARTITION BY network_id ORDER BY missing_count DESC, reading_type)::INT AS worst_rank
FROM merged_cells
GROUP BY 1, 2
