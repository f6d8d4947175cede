SELECT count(*) AS total_events, count(DISTINCT manufacturer_name) AS n_manufacturers,
    count(DISTINCT [manufacturer_name, brand_name, product_code]) AS n_devices,
    count(*) FILTER (death = 1) AS n_deaths, count(*) FILTER (injury = 1) AS n_injuries,
    count(*) FILTER (malfunction = 1) AS n_malfunctions, count(*) FILTER (other = 1) AS n_other,
    min(calendar_day) AS first_date, max(calendar_day) AS last_date
FROM graded_reports
