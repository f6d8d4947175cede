WITH points AS (
    SELECT mdr_report_key, 'severity' AS chart, '' AS label FROM named_reports
    UNION SELECT mdr_report_key, 'trend', strftime(day, '%Y%m') FROM named_reports
    WHERE day BETWEEN '2020-01-01' AND '2025-12-05'
    UNION SELECT mdr_report_key, 'brand', brand_name FROM named_reports WHERE event_type IN ('Death', 'Injury')
    UNION SELECT event_key, side || '_problem', problem FROM terms WHERE event_type IN ('Death', 'Injury')
    UNION SELECT event_key, side || '_cause', problem_category FROM root_causes
)
SELECT device_class, generic_name, chart, coalesce(event_type, 'Unknown') AS event_type, label, count(*) AS n_events
FROM points
JOIN named_reports USING (mdr_report_key)
JOIN devices USING (manufacturer_name, brand_name, product_code)
GROUP BY CUBE (device_class, generic_name), chart, coalesce(event_type, 'Unknown'), label
