-- Each listing in every extract since its first. `differs` compares presence, class and status with the one before.
SELECT listing_id, extracted_at, device_class, listing_status, updated_at IS NOT NULL AS is_present,
    lag(device_class) OVER in_order AS last_class, lag(listing_status) OVER in_order AS last_status,
    is_present IS DISTINCT FROM lag(updated_at IS NOT NULL) OVER in_order
        OR device_class IS DISTINCT FROM last_class
        OR listing_status IS DISTINCT FROM last_status AS differs
FROM (SELECT listing_id, min(extracted_at) AS first_seen FROM device_listings GROUP BY ALL)
JOIN (SELECT DISTINCT extracted_at FROM device_listings) ON extracted_at >= first_seen
LEFT JOIN (SELECT DISTINCT * FROM device_listings) USING (listing_id, extracted_at)
WINDOW in_order AS (PARTITION BY listing_id ORDER BY extracted_at)
