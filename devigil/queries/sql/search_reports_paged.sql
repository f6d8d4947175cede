SELECT mdr_report_key, day AS date_received, row_number() OVER (ORDER BY day, mdr_report_key) AS hit_number,
    (hit_number - 1) // 1000 * 1000 AS page_skip, count(*) OVER () AS total
FROM found_reports
WHERE product_code = 'DYE' AND day BETWEEN '2024-01-01' AND '2025-12-05'
