-- The elements of the valid deliveries.
SELECT *, report ->> 'mdr_report_key' AS mdr_report_key, report ->> 'event_type' AS event_type,
    CASE
        WHEN regexp_full_match(report ->> 'date_received', '[0-9]{8}')
        THEN try_strptime(report ->> 'date_received', '%Y%m%d')::DATE
    END AS day
FROM (
    SELECT source_file, landed_at, is_latest, unnest(elements) AS report,
        generate_subscripts(elements, 1)::INT AS file_row
    FROM (SELECT *, json_extract(if(is_valid, body, '[]'), '$[*]') AS elements FROM deliveries)
)
