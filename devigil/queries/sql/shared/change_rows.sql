-- All changes, in the columns that the register shares with them.
SELECT event_key, date_received, product_code, event_type, loaded_at, change_id FROM event_changes
