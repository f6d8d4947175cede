-- The last change of each event key, and all changes without one.
SELECT * FROM change_rows WHERE event_key IS NULL OR change_id IN (SELECT change_id FROM latest_changes)
