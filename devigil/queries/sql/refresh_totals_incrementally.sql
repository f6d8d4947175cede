WITH counted AS (
    SELECT first_device, event_type, loaded_at AS counted_at FROM current_reports
    UNION ALL
    SELECT device[1], event_type, NULL FROM raw_reports
    WHERE loaded_at < '2025-07-01'
    QUALIFY row_number() OVER (PARTITION BY mdr_report_key ORDER BY loaded_at DESC, source_file DESC) = 1
)
SELECT coalesce(first_device.device_report_product_code, 'Unknown') AS product_code,
    coalesce(event_type, 'Unknown') AS event_type, count(*) - count(counted_at) AS n_before,
    count(counted_at) AS n_after, max(counted_at) AS last_loaded_at
FROM counted
GROUP BY 1, 2
