SELECT mdr_report_key AS event_key,
    coalesce(flatten(list_transform(patient, lambda each: each.patient_problems)), [])
        || coalesce(product_problems, []) AS problems,
    problems || [coalesce(event_type, 'Unknown')] AS tags, len(problems)::INT AS n_problems
FROM current_reports
