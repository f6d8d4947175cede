SELECT event_type, (row_number() OVER (PARTITION BY event_type ORDER BY count(*) DESC, brand_name))::INT AS brand_rank,
    brand_name, count(*) AS n_events, count(*) / sum(count(*)) OVER (PARTITION BY event_type) AS share
FROM named_reports
WHERE event_type IN ('Death', 'Injury')
GROUP BY event_type, brand_name
QUALIFY brand_rank <= 10
