SELECT * FROM register_rows WHERE date_received IS NULL OR date_received < '2025-09-01'
UNION ALL SELECT * FROM change_rows
