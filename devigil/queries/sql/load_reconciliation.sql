WITH files AS (
    SELECT source_file, count(*) AS n_rows, count(DISTINCT (mdr_report_key, loaded_at)) AS n_versions,
        max(loaded_at) AS last_loaded_at
    FROM raw_reports
    GROUP BY ALL
)
SELECT source_file, n_rows, n_rows - n_versions AS n_repeats, n_versions - count(mdr_report_key) AS n_superseded,
    count(mdr_report_key) AS n_current, count(mdr_report_key) - count(day) AS n_undated, last_loaded_at
FROM files
LEFT JOIN current_reports USING (source_file)
GROUP BY source_file, n_rows, n_versions, last_loaded_at
