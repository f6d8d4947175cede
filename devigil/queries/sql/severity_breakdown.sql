SELECT coalesce(event_type, 'Unknown') AS event_type, severity_rank, count(*) AS n_events,
    count(*) / sum(count(*)) OVER () AS share
FROM ranked_reports
GROUP BY 1, 2
