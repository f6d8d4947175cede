SELECT * FROM register_rows kept
ANTI JOIN merge_batch changed ON kept.event_key = changed.event_key AND kept.date_received >= '2025-07-01'
UNION ALL SELECT * FROM merge_batch
