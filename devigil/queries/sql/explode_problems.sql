SELECT * FROM terms WHERE event_type IN ('Death', 'Injury')
