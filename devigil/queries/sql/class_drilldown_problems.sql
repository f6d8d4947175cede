SELECT generic_name, terms.event_type,
    (row_number() OVER (
        PARTITION BY generic_name, terms.event_type ORDER BY count(DISTINCT event_key) DESC, problem
    ))::INT AS problem_rank,
    problem, count(DISTINCT event_key) AS n_events
FROM named_reports
JOIN devices USING (manufacturer_name, brand_name, product_code)
JOIN terms ON event_key = mdr_report_key
WHERE device_class = '3' AND side = 'product' AND terms.event_type IN ('Death', 'Injury')
GROUP BY generic_name, terms.event_type, problem
QUALIFY problem_rank <= 5
