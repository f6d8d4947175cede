SELECT spelling AS raw_name, name AS manufacturer_name, rule_id, count(*) AS n_rows
FROM raw_reports
JOIN standard_names ON kind = 'manufacturer' AND spelling IS NOT DISTINCT FROM device[1].manufacturer_d_name
GROUP BY ALL
