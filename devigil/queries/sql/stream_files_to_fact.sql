SELECT event_key, date_key, device_key, event_type_key, landed_at AS loaded_at
FROM landed_facts
QUALIFY row_number() OVER (PARTITION BY event_key ORDER BY landed_at DESC, source_file DESC, file_row DESC) = 1
