-- The current reports with standard names, and a 1 in the column of their severity.
SELECT *, (event_type IS NOT DISTINCT FROM 'Death')::INT AS death,
    (event_type IS NOT DISTINCT FROM 'Injury')::INT AS injury,
    (event_type IS NOT DISTINCT FROM 'Malfunction')::INT AS malfunction, 1 - death - injury - malfunction AS other,
    CASE WHEN day BETWEEN '2020-01-01' AND '2025-12-05' THEN day END AS calendar_day
FROM named_reports
