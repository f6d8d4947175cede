WITH classes AS (
    SELECT device_key, manufacturer_name, arg_max(device_class, brand_name) AS device_class FROM devices GROUP BY ALL
)
SELECT device_class, year(calendar_day)::INT AS year, 'Q' || quarter(calendar_day) AS quarter_name,
    count(*) AS n_events, sum(death)::BIGINT AS n_deaths, sum(injury)::BIGINT AS n_injuries,
    sum(malfunction)::BIGINT AS n_malfunctions, sum(other)::BIGINT AS n_other, avg(death + injury) AS serious_share
FROM (SELECT *, md5(concat_ws('-', manufacturer_name, brand_name, product_code)) AS device_key FROM graded_reports)
JOIN classes USING (device_key, manufacturer_name)
GROUP BY ALL
