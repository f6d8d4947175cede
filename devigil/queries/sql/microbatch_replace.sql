SELECT * FROM register_rows WHERE date_received IS NULL OR date_received NOT BETWEEN '2025-09-01' AND '2025-10-31'
UNION ALL SELECT * FROM change_rows WHERE date_received BETWEEN '2025-09-01' AND '2025-10-31'
