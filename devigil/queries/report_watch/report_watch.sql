SELECT event_key, listing_id, event_type, loaded_at, CAST(:run AS int) AS written_by_run FROM {latest_reports}
