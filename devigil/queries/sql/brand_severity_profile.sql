SELECT brand_name, count(*) AS n_events, sum(death)::BIGINT AS n_deaths, sum(injury)::BIGINT AS n_injuries,
    sum(malfunction)::BIGINT AS n_malfunctions, sum(other)::BIGINT AS n_other, avg(death + injury) AS serious_share
FROM graded_reports
GROUP BY ALL
