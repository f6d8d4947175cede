SELECT rule_id, category, count(event_key) AS n_matched, count(event_key) FILTER (decides) AS n_decided,
    count(DISTINCT event_key) FILTER (decides) AS n_events
FROM problem_rules
LEFT JOIN (
    SELECT rule_id, decides, event_key FROM terms JOIN rule_matches USING (event_type, side, problem)
) USING (rule_id)
GROUP BY ALL
