WITH spine AS (
    SELECT product_code, unnest(range(DATE '2024-01-01', DATE '2025-12-05', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT product_code FROM current_reports)
)
SELECT product_code, day AS date_day, count(mdr_report_key) AS n_events,
    (sum(count(mdr_report_key)) OVER (PARTITION BY product_code ORDER BY day ROWS 6 PRECEDING))::BIGINT AS n_last_7_days
FROM spine
LEFT JOIN current_reports USING (product_code, day)
GROUP BY product_code, day
