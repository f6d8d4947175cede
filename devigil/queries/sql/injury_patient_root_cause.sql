SELECT event_key, problem_category FROM root_causes WHERE event_type = 'Injury' AND side = 'patient'
