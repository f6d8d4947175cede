SELECT root_causes.event_type, side, problem_category,
    array_to_string(list(event_key ORDER BY day DESC NULLS LAST, event_key)[1:5], ',') AS latest_events
FROM root_causes
JOIN current_reports ON event_key = mdr_report_key
GROUP BY ALL
