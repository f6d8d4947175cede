SELECT mdr_report_key AS event_key, listing_id, event_type, loaded_at,
    if(loaded_at < (SELECT max(loaded_at) FROM raw_reports WHERE loaded_at < '2025-07-01'), 1, 2) AS written_by_run,
    concat_ws(
        ',',
        if(listing_id IS NOT NULL AND is_listed IS NULL, 'listing_known', NULL),
        if(listing_id IS NULL, 'listing_present', NULL),
        if(event_type NOT IN ('Death', 'Injury', 'Malfunction', 'Other'), 'type_accepted', NULL)
    ) AS failed_tests
FROM current_reports
LEFT JOIN (SELECT DISTINCT listing_id, true AS is_listed FROM device_listings) USING (listing_id)
