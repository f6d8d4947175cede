SELECT 'listing_id' AS column_name, mdr_report_key, source_file, loaded_at FROM raw_reports WHERE listing_id IS NULL
UNION ALL SELECT 'date_received', mdr_report_key, source_file, loaded_at FROM raw_reports WHERE date_received IS NULL
UNION ALL SELECT 'event_type', mdr_report_key, source_file, loaded_at FROM raw_reports WHERE event_type IS NULL
