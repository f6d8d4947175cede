SELECT * FROM register_rows ANTI JOIN change_rows USING (event_key, product_code)
UNION ALL
SELECT * FROM change_rows
QUALIFY event_key IS NULL OR product_code IS NULL
    OR row_number() OVER (PARTITION BY event_key, product_code ORDER BY loaded_at DESC, change_id DESC) = 1
