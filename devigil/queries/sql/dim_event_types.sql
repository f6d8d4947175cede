SELECT DISTINCT md5(coalesce(event_type, 'Unknown')) AS event_type_key, coalesce(event_type, 'Unknown') AS event_type,
    severity_rank
FROM severities
