SELECT listing_id AS from_field, mdr_report_key
FROM raw_reports
ANTI JOIN device_listings USING (listing_id)
WHERE listing_id IS NOT NULL
