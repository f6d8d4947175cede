-- Every raw row with standard names and defaults.
SELECT dated_rows.*, brand.name AS brand_name, maker.name AS known_manufacturer,
    coalesce(maker.name, 'Unknown') AS manufacturer_name,
    coalesce(first_device.device_report_product_code, 'Unknown') AS product_code
FROM dated_rows
JOIN standard_names brand ON brand.kind = 'brand' AND brand.spelling IS NOT DISTINCT FROM first_device.brand_name
JOIN standard_names maker ON maker.kind = 'manufacturer'
    AND maker.spelling IS NOT DISTINCT FROM first_device.manufacturer_d_name
