WITH requests AS (
    SELECT request_id, attempt,
        max(coalesce((response ->> '$.meta.results.total')::BIGINT, 0))
            FILTER (page_skip = 0 AND response IS NOT NULL) AS total,
        CASE
            WHEN bool_or(page_skip = 0 AND http_status = 404) OR total = 0 THEN 'skipped'
            WHEN total IS NULL OR bool_or(response IS NULL) THEN 'failed'
            ELSE 'landed'
        END AS outcome,
        sum(json_array_length(response, '$.results'))::BIGINT AS records,
        list_unique(flatten(list(response ->> '$.results[*].mdr_report_key')))::BIGINT AS reports
    FROM last_attempt_pages
    GROUP BY request_id, attempt
)
SELECT request_id, attempt, outcome, total, if(outcome = 'landed', records, 0) AS n_records,
    if(outcome = 'landed', reports, 0) AS n_reports, outcome = 'landed' AND records >= total AS is_complete
FROM requests
