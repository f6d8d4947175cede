SELECT source_file, landed_at,
    CASE regexp_extract(body, '\S')
        WHEN '' THEN 'empty file'
        WHEN '[' THEN 'malformed JSON'
        ELSE 'not a JSON array'
    END AS rejection
FROM deliveries
WHERE NOT is_valid
