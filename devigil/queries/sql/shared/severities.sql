-- Each event type with its severity rank.
SELECT DISTINCT event_type,
    CASE
        WHEN contains(lower(event_type), 'death') THEN 1
        WHEN contains(lower(event_type), 'injury') THEN 2
        WHEN contains(lower(event_type), 'malfunction') THEN 3
        ELSE 4
    END AS severity_rank
FROM raw_reports
