SELECT mdr_report_key AS event_key, product_code, day AS date_received, event_type,
    length(event_text)::INT AS text_length
FROM current_reports
