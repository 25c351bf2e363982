-- uses: merged_rows, clean_hourly_table
SELECT network_id,
    count(*) FILTER (year(ts) = 2016) AS n_year_removed,
    count(*) FILTER (year(ts) <> 2016 AND n_filled IS NULL) AS n_dropped,
    count(n_filled) AS n_kept,
    min(ts) FILTER (year(ts) <> 2016 AND n_filled IS NULL) AS dropped_start,
    max(ts) FILTER (year(ts) <> 2016 AND n_filled IS NULL) AS dropped_end
FROM merged_rows LEFT JOIN clean_hourly_table USING (network_id, ts)
GROUP BY 1
