SELECT event_type, side, problem, count(*) AS n_mentions, count(DISTINCT event_key) AS n_events,
    count(DISTINCT event_key) / any_value(n_all) AS share
FROM terms
JOIN (SELECT event_type, count(*) AS n_all FROM current_reports GROUP BY ALL) USING (event_type)
WHERE event_type IN ('Death', 'Injury')
GROUP BY event_type, side, problem
