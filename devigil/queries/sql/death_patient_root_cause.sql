SELECT event_key, problem_category FROM root_causes WHERE event_type = 'Death' AND side = 'patient'
