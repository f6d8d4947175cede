SELECT mdr_report_key AS event_key, severity_rank, day + [5, 15, 30, 45][severity_rank] AS due_on, loaded_at
FROM ranked_reports
