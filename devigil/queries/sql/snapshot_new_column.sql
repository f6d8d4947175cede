WITH delivered AS (
    SELECT DISTINCT * REPLACE (CASE WHEN extracted_at >= '2025-01-01' THEN trace_code END AS trace_code)
    FROM device_listings
), openings AS (
    SELECT *, [manufacturer_name, brand_name, product_code, device_class, listing_status, trace_code] AS state
    FROM delivered
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY listing_id ORDER BY extracted_at)
        OR extracted_at = (SELECT min(extracted_at) FROM device_listings WHERE extracted_at >= '2025-01-01')
)
SELECT listing_id, extracted_at AS valid_from,
    lead(extracted_at) OVER (PARTITION BY listing_id ORDER BY extracted_at) AS valid_to,
    manufacturer_name, brand_name, product_code, device_class, listing_status, trace_code
FROM openings
