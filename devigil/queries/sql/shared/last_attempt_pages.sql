-- The pages of each request's last attempt. `response` is the body of a good page, else null.
SELECT * EXCLUDE (body),
    CASE WHEN http_status = 200 AND json_type(try_cast(body AS JSON), '$.results') = 'ARRAY' THEN body END AS response
FROM (SELECT DISTINCT * FROM api_pages)
QUALIFY attempt = max(attempt) OVER (PARTITION BY request_id)
