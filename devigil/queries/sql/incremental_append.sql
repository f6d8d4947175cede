SELECT * FROM register_rows
UNION ALL SELECT * FROM change_rows WHERE coalesce(loaded_at >= (SELECT max(loaded_at) FROM register_rows), true)
