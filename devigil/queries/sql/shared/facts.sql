-- The fact table after a full refresh.
SELECT mdr_report_key AS event_key,
    CASE WHEN day BETWEEN '2020-01-01' AND '2025-12-05' THEN strftime(day, '%Y%m%d')::INT END AS date_key,
    md5(concat_ws('-', manufacturer_name, brand_name, product_code)) AS device_key,
    md5(manufacturer_name) AS manufacturer_key,
    md5(coalesce(event_type, 'Unknown')) AS event_type_key,
    patient_text AS patient_problems, product_text AS product_problems, loaded_at
FROM staged_rows
QUALIFY row_number() OVER (PARTITION BY mdr_report_key ORDER BY loaded_at DESC, source_file DESC) = 1
