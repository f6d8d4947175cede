-- The register before any change.
SELECT event_key, date_received, product_code, event_type, loaded_at, NULL::BIGINT AS change_id FROM event_register
