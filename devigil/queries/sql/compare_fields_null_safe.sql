WITH pairs AS (
    SELECT unnest(['date_received', 'product_code', 'event_type', 'device_count']) AS column_name, event_key,
        unnest([a.date_received::TEXT, a.product_code, a.event_type, a.device_count::TEXT]) AS was,
        unnest([b.date_received::TEXT, b.product_code, b.event_type, b.device_count::TEXT]) AS becomes
    FROM event_register a
    JOIN latest_changes b USING (event_key)
)
SELECT column_name, count(event_key) AS n_pairs,
    count(event_key) FILTER (was = becomes) AS n_equal,
    count(event_key) FILTER (was IS NOT DISTINCT FROM becomes) AS n_equal_null_safe,
    count(becomes) FILTER (was IS NULL) AS n_filled,
    count(was) FILTER (becomes IS NULL) AS n_erased,
    count(event_key) FILTER (was != becomes) AS n_changed
FROM (SELECT unnest(['date_received', 'product_code', 'event_type', 'device_count']) AS column_name)
LEFT JOIN pairs USING (column_name)
GROUP BY ALL
