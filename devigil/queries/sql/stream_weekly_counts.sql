SELECT day - dayofweek(day)::INT AS week_start, day - dayofweek(day)::INT + 6 AS week_end,
    coalesce(event_type, 'Unknown') AS event_type, count(DISTINCT (mdr_report_key, loaded_at, source_file)) AS n_loads
FROM dated_rows
WHERE day IS NOT NULL
GROUP BY 1, 2, 3
