SELECT listing_id, updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY listing_id ORDER BY updated_at) AS valid_to,
    manufacturer_name, device_class, listing_status,
    md5(listing_id || strftime(updated_at, '|%Y-%m-%d %H:%M:%S.%f')) AS scd_id
FROM (SELECT DISTINCT * FROM device_listings) seen
WHERE NOT EXISTS (
    SELECT 1 FROM device_listings
    WHERE listing_id = seen.listing_id AND extracted_at < seen.extracted_at AND updated_at >= seen.updated_at
)
