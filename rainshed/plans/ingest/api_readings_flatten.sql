-- uses: feed_pages, variables
WITH entries AS (
    SELECT page_id, network_id, reading_type, unnest(listed) AS entry, generate_subscripts(listed, 1) AS entry_no
    FROM (SELECT *, json_extract(body, '$.data.readings[*]') AS listed FROM feed_pages)
    JOIN variables USING (endpoint)
), items AS (
    SELECT page_id, network_id, reading_type, entry_no, clock,
        unnest(listed) AS item, generate_subscripts(listed, 1) AS item_no
    FROM (
        SELECT *, json_extract(entry, '$.data[*]') AS listed,
            regexp_extract(entry ->> 'timestamp', '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d') AS clock
        FROM entries
    )
)
SELECT page_id, entry_no::INT AS entry_no, item_no::INT AS item_no, network_id, reading_type,
    try_cast(clock AS TIMESTAMP) AS ts,
    item ->> 'stationId' AS station_code,
    CASE WHEN json_type(item, 'value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (item ->> 'value')::DOUBLE END AS reading_value
FROM items
WHERE ts IS NOT NULL
