SELECT mdr_report_key, source_file, loaded_at, event_type
FROM current_reports
ANTI JOIN (
    SELECT mdr_report_key FROM raw_reports
    WHERE source_file NOT IN (SELECT source_file FROM deliveries WHERE is_latest AND is_valid)
    UNION ALL SELECT mdr_report_key FROM landed_reports WHERE is_latest
) USING (mdr_report_key)
