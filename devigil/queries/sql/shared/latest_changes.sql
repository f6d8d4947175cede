-- The last change of each event key.
SELECT *
FROM event_changes
WHERE event_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_key ORDER BY loaded_at DESC, change_id DESC) = 1
