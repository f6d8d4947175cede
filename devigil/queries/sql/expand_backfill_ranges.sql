WITH parsed AS (
    SELECT *, list_transform(
        string_split(date_range, ','),
        lambda piece: CASE WHEN regexp_full_match(piece, ' *[0-9]{8} *') THEN try_strptime(trim(piece), '%Y%m%d') END
    ) AS ends
    FROM backfill_requests
), requested AS (
    SELECT backfill_id, product_code, unnest(
        if(len(ends) <= 2 AND ends[1] <= ends[-1], generate_series(ends[1], ends[-1], INTERVAL 1 DAY), [NULL])
    )::DATE AS day
    FROM parsed
)
SELECT backfill_id, day AS partition_day, day IS NOT NULL AS is_valid,
    CASE WHEN day IS NOT NULL THEN count(mdr_report_key) END AS n_reports
FROM requested
LEFT JOIN found_reports USING (product_code, day)
GROUP BY backfill_id, day
