SELECT * FROM register_rows ANTI JOIN merge_batch USING (event_key)
UNION ALL SELECT * FROM merge_batch
