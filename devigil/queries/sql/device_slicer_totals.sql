SELECT device_class, generic_name, count(*) AS n_events, sum(death)::BIGINT AS n_deaths,
    sum(injury)::BIGINT AS n_injuries, count(DISTINCT [manufacturer_name, brand_name, product_code]) AS n_devices,
    count(DISTINCT manufacturer_name) AS n_manufacturers
FROM graded_reports
JOIN devices USING (manufacturer_name, brand_name, product_code)
GROUP BY CUBE (device_class, generic_name)
HAVING count(*) > 0
