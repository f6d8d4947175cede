WITH tracks AS (
    SELECT concat_ws('_', lower(event_type), side, 'problems') AS track,
        count(event_key) AS n_terms, count(DISTINCT event_key) AS n_events
    FROM (VALUES ('Death', 'patient'), ('Death', 'product'), ('Injury', 'patient'), ('Injury', 'product'))
        AS wanted(event_type, side)
    LEFT JOIN terms USING (event_type, side)
    GROUP BY ALL
)
SELECT 'stg_adverse_events' AS model, count(*) AS n_rows FROM raw_reports
UNION ALL SELECT 'dim_dates', DATE '2025-12-05' - DATE '2020-01-01' + 1
UNION ALL SELECT 'dim_devices', count(*) FROM devices
UNION ALL SELECT 'dim_manufacturers', count(DISTINCT manufacturer_name) FROM devices
UNION ALL SELECT 'dim_event_types', count(DISTINCT coalesce(event_type, 'Unknown')) FROM raw_reports
UNION ALL SELECT 'fct_adverse_events', count(DISTINCT mdr_report_key) FROM raw_reports
UNION ALL SELECT track || '_exploded', n_terms FROM tracks
UNION ALL SELECT track || '_category', n_terms FROM tracks
UNION ALL SELECT track || '_root_cause', n_events FROM tracks
