SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, year(d)::INT AS year, month(d)::INT AS month,
    day(d)::INT AS day, quarter(d)::INT AS quarter, dayofweek(d)::INT AS day_of_week, week(d)::INT AS week_of_year,
    dayname(d) AS day_name, monthname(d) AS month_name, 'Q' || quarter(d) AS quarter_name
FROM (SELECT DATE '2020-01-01' + range::INT AS d FROM range(2500))
WHERE d <= (SELECT max(loaded_at) FROM raw_reports)
