SELECT spelling AS raw_name, name AS brand_name, rule_id, count(*) AS n_rows
FROM raw_reports
JOIN standard_names ON kind = 'brand' AND spelling IS NOT DISTINCT FROM device[1].brand_name
GROUP BY ALL
