-- The most recent row of each report, with standard names.
SELECT *
FROM named_rows
QUALIFY row_number() OVER (PARTITION BY mdr_report_key ORDER BY loaded_at DESC, source_file DESC) = 1
