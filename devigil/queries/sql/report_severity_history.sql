WITH loads AS (
    SELECT mdr_report_key AS event_key, loaded_at, raw_reports.event_type, severity_rank
    FROM raw_reports
    JOIN severities ON raw_reports.event_type IS NOT DISTINCT FROM severities.event_type
    QUALIFY row_number() OVER (PARTITION BY mdr_report_key, loaded_at ORDER BY source_file DESC) = 1
), openings AS (
    SELECT * FROM loads
    QUALIFY [event_type] IS DISTINCT FROM lag([event_type]) OVER (PARTITION BY event_key ORDER BY loaded_at)
)
SELECT event_key, loaded_at AS valid_from, lead(loaded_at) OVER in_order AS valid_to, event_type, severity_rank,
    coalesce(severity_rank < lag(severity_rank) OVER in_order, false) AS is_upgrade
FROM openings
WINDOW in_order AS (PARTITION BY event_key ORDER BY loaded_at)
