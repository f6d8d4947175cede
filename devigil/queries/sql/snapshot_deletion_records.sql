SELECT listing_id, extracted_at AS valid_from,
    lead(extracted_at) OVER (PARTITION BY listing_id ORDER BY extracted_at) AS valid_to,
    if(is_present, device_class, last_class) AS device_class,
    if(is_present, listing_status, last_status) AS listing_status, NOT is_present AS is_deleted
FROM listing_states
WHERE differs
