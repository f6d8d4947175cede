-- The fact row of each landed report that has a key.
SELECT landed_reports.*, mdr_report_key AS event_key,
    CASE WHEN day BETWEEN '2020-01-01' AND '2025-12-05' THEN strftime(day, '%Y%m%d')::INT END AS date_key,
    md5(concat_ws(
        '-', coalesce(maker.name, 'Unknown'), brand.name,
        coalesce(report ->> '$.device[0].device_report_product_code', 'Unknown')
    )) AS device_key,
    md5(coalesce(maker.name, 'Unknown')) AS manufacturer_key,
    md5(coalesce(event_type, 'Unknown')) AS event_type_key
FROM landed_reports
JOIN standard_names brand ON brand.kind = 'brand'
    AND brand.spelling IS NOT DISTINCT FROM (report ->> '$.device[0].brand_name')
JOIN standard_names maker ON maker.kind = 'manufacturer'
    AND maker.spelling IS NOT DISTINCT FROM (report ->> '$.device[0].manufacturer_d_name')
WHERE mdr_report_key IS NOT NULL
