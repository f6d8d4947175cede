SELECT table_name, unique_field, count(*) AS n_records
FROM (
    SELECT 'raw_reports' AS table_name, mdr_report_key AS unique_field FROM raw_reports
    UNION ALL SELECT 'event_changes', event_key::TEXT FROM event_changes
)
GROUP BY ALL
HAVING count(unique_field) > 1
