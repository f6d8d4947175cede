SELECT listing_id, count(*) AS n_events, count(*) FILTER (event_type = 'Death') AS n_deaths,
    count(*) FILTER (event_type = 'Injury') AS n_injuries, max(loaded_at) AS last_loaded_at
FROM current_reports
WHERE listing_id IS NOT NULL
GROUP BY listing_id
