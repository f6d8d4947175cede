-- Each delivery once, with whether it is a JSON array and whether it is its file's latest.
SELECT *, coalesce(json_type(try_cast(body AS JSON)) = 'ARRAY', false) AS is_valid,
    landed_at = max(landed_at) OVER (PARTITION BY source_file) AS is_latest
FROM (SELECT DISTINCT * FROM landed_files)
