SELECT * FROM register_rows ANTI JOIN change_rows USING (event_key)
UNION ALL SELECT * FROM change_rows
