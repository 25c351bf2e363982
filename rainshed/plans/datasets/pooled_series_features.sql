WITH pooled AS (
    SELECT ts, avg(reading_value) FILTER (isfinite(reading_value)) AS observed
    FROM station_readings
    WHERE reading_type = 'rainfall' AND ts IS NOT NULL
    GROUP BY 1
)
SELECT ts, row_number() OVER series AS seq_no, observed, carried,
    coalesce(observed, avg(observed) OVER (ORDER BY epoch_us(ts) RANGE 86399999999 PRECEDING)) AS rolling_filled,
    coalesce(epoch(ts - lag(ts) OVER series) / 3600, 0) AS elapsed_time,
    carried - lag(carried) OVER series AS delta,
    lead(carried) OVER series AS target
FROM (SELECT *, last_value(observed IGNORE NULLS) OVER (ORDER BY ts) AS carried FROM pooled)
WINDOW series AS (ORDER BY ts)
