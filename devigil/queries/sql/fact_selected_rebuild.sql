WITH earlier AS (SELECT * FROM named_rows WHERE loaded_at < '2025-07-01')
SELECT mdr_report_key AS event_key,
    CASE WHEN day BETWEEN '2020-01-01' AND '2025-06-30' THEN strftime(day, '%Y%m%d')::INT END AS date_key,
    CASE
        WHEN [manufacturer_name, brand_name, product_code]
            IN (SELECT [manufacturer_name, brand_name, product_code] FROM earlier)
        THEN md5(concat_ws('-', manufacturer_name, brand_name, product_code))
    END AS device_key,
    CASE
        WHEN manufacturer_name IN (SELECT manufacturer_name FROM earlier) THEN md5(manufacturer_name)
    END AS manufacturer_key,
    CASE
        WHEN coalesce(event_type, 'Unknown') IN (SELECT coalesce(event_type, 'Unknown') FROM earlier)
        THEN md5(coalesce(event_type, 'Unknown'))
    END AS event_type_key
FROM named_reports
