-- The most recent row of each report.
SELECT *, coalesce(first_device.device_report_product_code, 'Unknown') AS product_code
FROM dated_rows
QUALIFY row_number() OVER (PARTITION BY mdr_report_key ORDER BY loaded_at DESC, source_file DESC) = 1
