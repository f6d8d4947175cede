SELECT source_name, split_part(source_file, '/', 1) AS folder, max(loaded_at) AS max_loaded_at,
    TIMESTAMP '2025-12-05' AS snapshotted_at,
    (epoch_us(TIMESTAMP '2025-12-05') - epoch_us(max(loaded_at))) / 1e6 AS age_seconds
FROM (
    SELECT 'raw_reports' AS source_name, source_file, loaded_at FROM raw_reports
    UNION ALL SELECT 'landed_files', source_file, landed_at FROM landed_files
)
GROUP BY 1, 2
