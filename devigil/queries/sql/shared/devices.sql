-- The device dimension.
SELECT md5(concat_ws('-', manufacturer_name, brand_name, product_code)) AS device_key,
    manufacturer_name, brand_name, product_code,
    max(coalesce(first_device.openfda.device_name, 'Unknown')) AS device_name,
    max(coalesce(first_device.generic_name, 'Unknown')) AS generic_name,
    max(coalesce(first_device.openfda.device_class, 'Unknown')) AS device_class
FROM named_rows
GROUP BY manufacturer_name, brand_name, product_code
