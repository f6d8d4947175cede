WITH openings AS (
    SELECT *, {'class': device_class, 'status': listing_status} AS state
    FROM (SELECT DISTINCT * FROM device_listings)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY listing_id ORDER BY extracted_at)
)
SELECT listing_id, extracted_at AS valid_from,
    lead(extracted_at) OVER (PARTITION BY listing_id ORDER BY extracted_at) AS valid_to,
    brand_name, device_class, listing_status,
    md5(listing_id || strftime(extracted_at, '|%Y-%m-%d %H:%M:%S.%f')) AS scd_id
FROM openings
