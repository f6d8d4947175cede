SELECT mdr_report_key AS event_key, day AS date_received, event_type, coalesce(len(device), 0)::INT AS n_devices,
    loaded_at
FROM current_reports
