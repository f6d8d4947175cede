WITH whole AS (
    SELECT event_key, side, first(category ORDER BY priority, category) AS whole_category
    FROM (SELECT *, trim(item, ' ') AS problem FROM problem_items)
    JOIN term_categories USING (event_type, side, problem)
    GROUP BY ALL
)
SELECT event_key, side, event_type, problem_category AS split_category, whole_category
FROM root_causes
JOIN whole USING (event_key, side)
WHERE problem_category != whole_category
