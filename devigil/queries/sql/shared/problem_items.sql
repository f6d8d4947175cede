-- Each item of each current report's two lists. An empty list or a null item is one empty item.
SELECT event_type, side, event_key, coalesce(unnest(if(len(items) = 0, [''], items)), '') AS item
FROM (
    SELECT event_type, mdr_report_key AS event_key, unnest(['patient', 'product']) AS side,
        unnest([patient[1].patient_problems, product_problems]) AS items
    FROM current_reports
)
