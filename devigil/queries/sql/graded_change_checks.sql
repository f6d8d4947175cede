WITH measured(test_name, failures) AS (
    SELECT 'key_present', count(*) FROM event_changes WHERE event_key IS NULL
    UNION ALL
    SELECT 'recent_code_present', count(*) FROM event_changes
    WHERE product_code IS NULL AND date_received >= '2025-09-01'
    UNION ALL
    SELECT 'key_unique', count(*) FROM (
        SELECT 1 FROM event_changes QUALIFY count(event_key) OVER (PARTITION BY event_key) > 1
    )
    UNION ALL
    SELECT 'type_accepted', least(count(DISTINCT event_type), 5) FROM event_changes
    WHERE event_type NOT IN ('Death', 'Injury', 'Malfunction', 'Other')
)
SELECT *, failures != 0 AS should_warn, failures > 100 AS should_error,
    CASE WHEN should_error THEN 'error' WHEN should_warn THEN 'warn' ELSE 'pass' END AS status
FROM measured
