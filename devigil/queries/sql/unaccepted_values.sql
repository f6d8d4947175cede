SELECT 'event_type' AS column_name, event_type AS value_field, count(*) AS n_records
FROM raw_reports WHERE event_type NOT IN ('Death', 'Injury', 'Malfunction', 'Other') GROUP BY event_type
UNION ALL
SELECT 'health_professional', health_professional, count(*)
FROM raw_reports WHERE health_professional NOT IN ('Y', 'N') GROUP BY health_professional
