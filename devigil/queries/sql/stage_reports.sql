SELECT mdr_report_key, day AS date_received, brand_name,
    coalesce(first_device.device_operator, 'Unknown') AS device_operator,
    product_code,
    coalesce(first_device.generic_name, 'Unknown') AS generic_name,
    coalesce(first_device.openfda.device_class, 'Unknown') AS device_class,
    coalesce(first_device.openfda.device_name, 'Unknown') AS device_name,
    known_manufacturer AS manufacturer_name, event_type, health_professional,
    patient_text AS patient_problems, product_text AS product_problems, loaded_at
FROM staged_rows
