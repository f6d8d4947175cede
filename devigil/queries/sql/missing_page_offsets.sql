WITH announced AS (
    SELECT request_id, (response ->> '$.meta.results.total')::BIGINT AS total,
        (response ->> '$.meta.results.limit')::BIGINT AS page_size
    FROM last_attempt_pages
    WHERE page_skip = 0
), expected AS (
    SELECT *, unnest(range(0, total, page_size)) AS page_skip FROM announced WHERE total > 0 AND page_size > 0
)
SELECT request_id, page_skip // page_size + 1 AS page_number, page_skip,
    CASE WHEN attempt IS NULL THEN 'absent' WHEN response IS NULL THEN 'bad' ELSE 'empty' END AS reason
FROM expected
LEFT JOIN last_attempt_pages USING (request_id, page_skip)
WHERE coalesce(json_array_length(response, '$.results'), 0) = 0
