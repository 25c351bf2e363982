WITH collections AS (
    SELECT collection_id, network_id, reading_type, collection_metadata.child_datasets AS datasets,
        try_cast(regexp_extract(collection_metadata.coverage_start, '^[0-9]{4}') AS INT) AS first_year,
        try_cast(regexp_extract(collection_metadata.coverage_end, '^[0-9]{4}') AS INT) AS last_year,
        coalesce(len(datasets) > 0 AND len(datasets) = last_year - first_year + 1, false) AS fits
    FROM dataset_collections
), wanted AS (
    SELECT collection_id, unnest(generate_series(first_year, last_year))::INT AS data_year,
        network_id, reading_type, unnest(datasets) AS dataset_id
    FROM collections
    WHERE fits
)
SELECT *, CASE WHEN EXISTS (
    SELECT 1 FROM archive_files f
    WHERE f.network_id = w.network_id AND f.reading_type = w.reading_type AND f.csv_text <> ''
        AND f.file_name = w.reading_type || '_' || w.data_year || '.csv'
) THEN 'landed' ELSE 'missing' END AS status
FROM wanted w
UNION ALL
SELECT collection_id, NULL, network_id, reading_type, NULL, 'mismatch' FROM collections WHERE NOT fits
