WITH earliest AS (
    SELECT manufacturer_name, brand_name, product_code, device_class FROM device_listings
    WHERE extracted_at = (SELECT min(extracted_at) FROM device_listings)
), newest AS (
    SELECT manufacturer_name, brand_name, product_code, device_class FROM device_listings
    WHERE extracted_at = (SELECT max(extracted_at) FROM device_listings)
)
SELECT *, 'only_first' AS membership FROM (SELECT * FROM earliest EXCEPT SELECT * FROM newest)
UNION ALL SELECT *, 'only_last' FROM (SELECT * FROM newest EXCEPT SELECT * FROM earliest)
UNION ALL SELECT *, 'both' FROM (SELECT * FROM earliest INTERSECT SELECT * FROM newest)
