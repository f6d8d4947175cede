SELECT manufacturer_name, string_agg(DISTINCT product_code, ',' ORDER BY product_code) AS product_codes,
    array_to_string(list(mdr_report_key ORDER BY loaded_at DESC, mdr_report_key)[1:5], ',') AS latest_reports,
    bool_or(event_type = 'Death') AS any_death, min(product_code) AS example_code
FROM named_reports
GROUP BY manufacturer_name
