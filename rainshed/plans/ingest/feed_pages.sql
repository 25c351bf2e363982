-- Each page once; `body` is null if the page failed.
SELECT *, CASE WHEN http_status = 200 AND json_valid(body_text) THEN body_text END AS body
FROM (SELECT DISTINCT * FROM api_pages)
