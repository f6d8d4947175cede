SELECT event_key, listing_id, event_type, loaded_at
FROM (
    SELECT mdr_report_key AS event_key, listing_id, event_type, loaded_at,
        row_number() OVER (PARTITION BY mdr_report_key ORDER BY loaded_at DESC, source_file DESC) AS recency
    FROM {raw_reports}
    WHERE mdr_report_key IS NOT NULL
)
WHERE recency = 1
