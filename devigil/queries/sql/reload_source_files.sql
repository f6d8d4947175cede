WITH latest AS (
    SELECT * FROM deliveries WHERE is_latest
), afterwards AS (
    SELECT source_file, mdr_report_key FROM raw_reports
    WHERE source_file NOT IN (SELECT source_file FROM latest WHERE is_valid)
    UNION ALL SELECT source_file, mdr_report_key FROM landed_reports WHERE is_latest
)
SELECT source_file,
    CASE
        WHEN is_valid IS NULL THEN 'untouched'
        WHEN NOT is_valid THEN 'rejected'
        WHEN n_before > 0 THEN 'replaced'
        ELSE 'added'
    END AS action,
    coalesce(n_before, 0) AS rows_before, coalesce(n_after, 0) AS rows_after, coalesce(n_keys, 0) AS reports_after
FROM (SELECT source_file, count(*) AS n_before FROM raw_reports GROUP BY ALL)
FULL JOIN latest USING (source_file)
LEFT JOIN (
    SELECT source_file, count(*) AS n_after, count(DISTINCT mdr_report_key) AS n_keys FROM afterwards GROUP BY ALL
) USING (source_file)
