-- The foremost category of each death and injury, per side.
SELECT event_type, side, event_key, first(category ORDER BY priority, category) AS problem_category
FROM terms
JOIN term_categories USING (event_type, side, problem)
GROUP BY ALL
