SELECT source_file, landed_at, file_row, mdr_report_key, day AS date_received,
    report ->> '$.device[0].brand_name' AS raw_brand_name,
    coalesce(report ->> '$.device[0].device_report_product_code', 'Unknown') AS product_code,
    coalesce(report ->> '$.device[0].openfda.device_class', 'Unknown') AS device_class,
    CASE WHEN json_type(report, '$.patient[0].patient_problems') = 'ARRAY' THEN coalesce(array_to_string(
        list_transform(report ->> '$.patient[0].patient_problems[*]', lambda item: coalesce(item, '')), ', '
    ), '') END AS patient_problems
FROM landed_reports
