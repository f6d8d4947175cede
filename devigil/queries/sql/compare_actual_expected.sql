SELECT source_file, mdr_report_key, event_type, if(sum(weight) > 0, 'actual', 'expected') AS actual_or_expected,
    abs(sum(weight))::BIGINT AS n_extra
FROM (
    SELECT source_file, mdr_report_key, event_type, 1 AS weight FROM raw_reports
    UNION ALL SELECT source_file, mdr_report_key, event_type, -1 FROM landed_reports WHERE is_latest
)
WHERE source_file IN (SELECT source_file FROM deliveries WHERE is_latest AND is_valid)
    AND source_file IN (SELECT source_file FROM raw_reports)
GROUP BY source_file, mdr_report_key, event_type
HAVING sum(weight) != 0
