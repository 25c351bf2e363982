-- uses: values_on_the_hour
SELECT network_id, reading_type, ts + to_hours(lag_no) AS ts, sum(weight * value) AS differenced
FROM (SELECT *, unnest([0, 1, 24, 25]) AS lag_no, unnest([1, -1, -1, 1]) AS weight FROM values_on_the_hour)
GROUP BY 1, 2, 3
HAVING count(*) = 4
