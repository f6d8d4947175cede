SELECT event_type, side, problem_category, count(*) AS n_events,
    count(*) / sum(count(*)) OVER (PARTITION BY event_type, side) AS share
FROM root_causes
GROUP BY event_type, side, problem_category
