-- uses: complete_rows, labelled_rows
SELECT network_id, column_name,
    row_number() OVER (PARTITION BY network_id ORDER BY serving_no)::INT AS column_no, serving_no,
    count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test
FROM (
    SELECT network_id, ts, unnest(['m_' || month(ts), 'h_' || hour(ts)]) AS column_name,
        unnest([month(ts), hour(ts) + 13])::INT AS serving_no
    FROM complete_rows
)
LEFT JOIN labelled_rows USING (network_id, ts)
GROUP BY network_id, column_name, serving_no
