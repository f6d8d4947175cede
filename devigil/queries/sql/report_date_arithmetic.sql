SELECT mdr_report_key AS event_key, day + 30 AS plus_30_days, (day + INTERVAL 1 MONTH)::DATE AS plus_1_month,
    date_trunc('week', day)::DATE AS week_start, date_trunc('month', day)::DATE AS month_start,
    last_day(date_trunc('quarter', day) + INTERVAL 2 MONTH) AS quarter_end, date_trunc('year', day)::DATE AS year_start,
    (loaded_at::DATE - day)::INT AS days_to_load,
    ((date_trunc('week', loaded_at)::DATE - week_start) // 7)::INT AS weeks_to_load,
    date_diff('month', day, loaded_at::DATE)::INT AS months_to_load
FROM current_reports
