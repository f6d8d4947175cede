SELECT * FROM register_rows ANTI JOIN merge_batch USING (event_key)
UNION ALL SELECT * FROM merge_batch ANTI JOIN register_rows USING (event_key)
UNION ALL
SELECT event_key, kept.date_received, kept.product_code, changed.event_type, changed.loaded_at, changed.change_id
FROM register_rows kept
JOIN merge_batch changed USING (event_key)
