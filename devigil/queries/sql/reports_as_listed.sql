SELECT mdr_report_key AS event_key, report.listing_id, extracted_at, device_class, listing_status
FROM current_reports report
LEFT JOIN device_listings listing ON listing.listing_id = report.listing_id AND extracted_at <= day
QUALIFY row_number() OVER (PARTITION BY mdr_report_key ORDER BY extracted_at DESC) = 1
