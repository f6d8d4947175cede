-- Every rule that matches a term, and whether it is the first.
SELECT event_type, side, problem, rule_id, category, priority,
    rule_id = min(rule_id) OVER (PARTITION BY event_type, side, problem) AS decides
FROM vocabulary
JOIN problem_rules USING (event_type, side)
WHERE problem LIKE regexp_replace(pattern, '[!_]', '!\0', 'g') ESCAPE '!'
