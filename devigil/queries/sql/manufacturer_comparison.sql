SELECT manufacturer_name, count(*) AS n_events, sum(death)::BIGINT AS n_deaths, sum(injury)::BIGINT AS n_injuries,
    sum(malfunction)::BIGINT AS n_malfunctions, sum(other)::BIGINT AS n_other, avg(death + injury) AS serious_share,
    count(DISTINCT brand_name) AS n_brands, (rank() OVER (ORDER BY count(*) DESC))::INT AS volume_rank
FROM graded_reports
GROUP BY manufacturer_name
