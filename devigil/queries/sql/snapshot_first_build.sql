SELECT DISTINCT listing_id, manufacturer_name, brand_name, device_class, listing_status,
    md5(listing_id || strftime(updated_at, '|%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
    updated_at AS version_updated_at, updated_at AS valid_from, TIMESTAMP '2199-12-31' AS valid_to
FROM device_listings
WHERE extracted_at = (SELECT min(extracted_at) FROM device_listings)
