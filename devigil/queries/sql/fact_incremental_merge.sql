WITH earlier AS (SELECT * FROM raw_reports WHERE loaded_at < '2025-07-01'),
batch AS (SELECT * FROM raw_reports WHERE loaded_at >= (SELECT max(loaded_at) FROM earlier))
SELECT event_key, date_key, device_key, event_type_key, loaded_at,
    CASE
        WHEN event_key NOT IN (SELECT mdr_report_key FROM earlier) THEN 'inserted'
        WHEN event_key IN (SELECT mdr_report_key FROM batch) THEN 'updated'
        ELSE 'kept'
    END AS merge_action
FROM facts
