SELECT (row_number() OVER (ORDER BY loaded_at DESC, mdr_report_key DESC))::INT AS row_no,
    mdr_report_key, loaded_at, event_type, date_received, first_device.brand_name AS raw_brand_name
FROM current_reports
QUALIFY row_no <= 100
