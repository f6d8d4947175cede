SELECT product_code, severity_rank, count(*) AS n_events FROM ranked_reports GROUP BY ALL
