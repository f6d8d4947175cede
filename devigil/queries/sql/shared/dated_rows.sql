-- Every raw row with its first device and its day of receipt, if that is valid.
SELECT *, device[1] AS first_device,
    CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN try_strptime(date_received, '%Y%m%d')::DATE END AS day
FROM raw_reports
