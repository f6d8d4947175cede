-- The current reports with their severity rank.
SELECT current_reports.*, severity_rank
FROM current_reports
JOIN severities ON current_reports.event_type IS NOT DISTINCT FROM severities.event_type
