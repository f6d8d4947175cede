SELECT listing_id, extracted_at AS valid_from,
    lead(extracted_at) OVER (PARTITION BY listing_id ORDER BY extracted_at) AS valid_to, device_class, listing_status
FROM listing_states
WHERE differs
QUALIFY is_present
