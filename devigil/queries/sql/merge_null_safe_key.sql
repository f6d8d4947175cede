SELECT * FROM register_rows kept
ANTI JOIN change_rows changed
    ON kept.event_key = changed.event_key AND kept.product_code IS NOT DISTINCT FROM changed.product_code
UNION ALL
SELECT * FROM change_rows
QUALIFY row_number() OVER (PARTITION BY event_key, product_code ORDER BY loaded_at DESC, change_id DESC) = 1
