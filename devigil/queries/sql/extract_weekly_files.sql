SELECT concat(
        if(product_code = 'DYE', 'heart-valves', 'pulse-oximeters'), '/', product_code,
        strftime(week_start, '_%Y%m%d'), strftime(week_start + 6, '_%Y%m%d.json')
    ) AS file_path,
    product_code, week_start, count(*) AS n_reports, min(mdr_report_key) AS first_key, max(mdr_report_key) AS last_key
FROM found_reports
WHERE product_code IN ('DYE', 'MUD')
GROUP BY product_code, week_start
