SELECT source_file, file_row, mdr_report_key,
    CASE WHEN json_type(report, '$.intake.channel') = 'VARCHAR' THEN report ->> '$.intake.channel' END AS intake_channel,
    CASE WHEN json_type(report, '$.intake.flags') = 'ARRAY' THEN coalesce(array_to_string(list_transform(
        json_extract(report, '$.intake.flags[*]'), lambda item: if(json_type(item) = 'VARCHAR', item ->> '$', '')
    ), ', '), '') END AS intake_flags,
    CASE
        WHEN json_type(report) = 'OBJECT'
        THEN coalesce(array_to_string(list_sort(list_distinct(json_keys(report))), ','), '')
    END AS field_names
FROM landed_reports
WHERE is_latest
