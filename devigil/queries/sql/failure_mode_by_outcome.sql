SELECT current_reports.event_type, of_product.problem_category AS product_category,
    of_patient.problem_category AS patient_category, count(*) AS n_events
FROM current_reports
LEFT JOIN root_causes of_product ON of_product.event_key = mdr_report_key AND of_product.side = 'product'
LEFT JOIN root_causes of_patient ON of_patient.event_key = mdr_report_key AND of_patient.side = 'patient'
WHERE current_reports.event_type IN ('Death', 'Injury')
GROUP BY ALL
