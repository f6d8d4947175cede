SELECT source_file, file_row, TIMESTAMP '2025-12-05' AS loaded_at, mdr_report_key,
    report ->> 'date_received' AS date_received, event_type,
    coalesce(json_array_length(report, '$.device'), 0)::INT AS n_devices
FROM landed_reports
WHERE is_latest
