-- Each dated current report under each distinct product code of its devices.
SELECT DISTINCT *
FROM (
    SELECT mdr_report_key, day, day - dayofweek(day)::INT AS week_start,
        unnest(list_transform(device, lambda each: each.device_report_product_code)) AS product_code
    FROM current_reports
    WHERE day IS NOT NULL
)
