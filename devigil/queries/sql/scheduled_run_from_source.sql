WITH filed AS (
    SELECT mdr_report_key, week_start,
        if(product_code = 'DYE', 'heart-valves/', 'pulse-oximeters/') || product_code
            || strftime(week_start, '_%Y%m%d') || strftime(week_start + 6, '_%Y%m%d.json') AS file_name
    FROM found_reports
    WHERE product_code IN ('DYE', 'MUD') AND week_start BETWEEN '2024-01-07' AND '2025-10-12'
)
SELECT mdr_report_key AS event_key, strftime(day, '%Y%m%d')::INT AS date_key,
    md5(coalesce(event_type, 'Unknown')) AS event_type_key,
    string_agg(file_name, ',' ORDER BY file_name) AS source_files, week_start = '2025-10-12' AS from_this_run
FROM filed
JOIN current_reports USING (mdr_report_key)
GROUP BY ALL
