-- The category and priority of each term of a death or injury.
SELECT event_type, side, problem,
    coalesce(category, if(side = 'patient', 'Symptomatic Presentation', 'Insufficient Information')) AS category,
    coalesce(priority, CASE WHEN side = 'patient' THEN 8 WHEN event_type = 'Death' THEN 4 ELSE 5 END) AS priority
FROM vocabulary
LEFT JOIN (SELECT * FROM rule_matches WHERE decides) USING (event_type, side, problem)
WHERE event_type IN ('Death', 'Injury')
