SELECT *, NULL::TEXT AS report_source FROM event_register ANTI JOIN latest_changes USING (event_key)
UNION ALL BY NAME
SELECT latest_changes.* EXCLUDE (change_id), health_professional
FROM latest_changes
LEFT JOIN event_register USING (event_key)
