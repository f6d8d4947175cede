WITH typed AS (
    SELECT *, first_device.openfda.device_class AS class_text,
        try_cast(regexp_extract(mdr_report_key, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS BIGINT) AS report_number,
        try_cast(regexp_extract(class_text, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INT) AS device_class
    FROM current_reports
)
SELECT mdr_report_key, report_number, device_class, day AS date_received,
    (list_count([mdr_report_key, class_text, typed.date_received])
        - list_count([report_number, device_class, year(day)]))::INT AS n_unfit,
    (health_professional = 'Y')::TEXT AS by_professional
FROM typed
