WITH weeks AS (
    SELECT unnest(['DYE', 'MUD']) AS product_code, range::DATE AS week_start
    FROM range(DATE '2024-01-01', DATE '2025-12-06', INTERVAL 1 DAY)
    WHERE dayofweek(range) = 0
)
SELECT product_code, week_start, if(count(day) > 0, 'loaded', 'skipped') AS outcome, count(day) AS n_reports,
    (sum(count(day)) OVER (PARTITION BY product_code ORDER BY week_start))::BIGINT AS reports_so_far
FROM weeks
LEFT JOIN found_reports USING (product_code, week_start)
GROUP BY product_code, week_start
