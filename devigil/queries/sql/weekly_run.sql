WITH loaded AS (
    SELECT *, list_transform(report ->> '$.product_problems[*]', lambda item: coalesce(item, '')) AS items
    FROM landed_facts
    WHERE is_latest
    QUALIFY row_number() OVER (PARTITION BY event_key ORDER BY source_file DESC, file_row DESC) = 1
)
SELECT event_key, date_key, manufacturer_key, event_type_key,
    CASE
        WHEN json_type(report, '$.product_problems') = 'ARRAY' THEN coalesce(array_to_string(items, ', '), '')
    END AS product_problems,
    true AS from_this_run
FROM loaded
UNION ALL
SELECT event_key, date_key, manufacturer_key, event_type_key, product_problems, false
FROM facts ANTI JOIN loaded USING (event_key)
