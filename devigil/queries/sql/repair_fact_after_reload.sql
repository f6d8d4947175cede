WITH candidates AS (
    SELECT event_key, true AS is_element, NULL AS loaded_at, source_file, file_row, event_type_key, manufacturer_key
    FROM landed_facts
    WHERE is_latest
    UNION ALL
    SELECT mdr_report_key, false, loaded_at, source_file, NULL, md5(coalesce(event_type, 'Unknown')),
        md5(manufacturer_name)
    FROM named_rows
    WHERE source_file NOT IN (SELECT source_file FROM deliveries WHERE is_latest AND is_valid)
), winners AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY event_key ORDER BY is_element DESC, loaded_at DESC, source_file DESC, file_row DESC
    ) = 1
)
SELECT coalesce(event_key, mdr_report_key) AS event_key,
    CASE
        WHEN winners.event_key IS NULL THEN 'deleted'
        WHEN mdr_report_key IS NULL THEN 'inserted'
        WHEN is_element THEN 'updated'
        WHEN (winners.loaded_at, winners.source_file) != (stored.loaded_at, stored.source_file) THEN 'reverted'
        ELSE 'kept'
    END AS action,
    winners.source_file, event_type_key, manufacturer_key
FROM winners
FULL JOIN current_reports stored ON mdr_report_key = event_key
