SELECT DISTINCT source_file, string_split(source_file, '/')[1] AS folder,
    string_split(source_file, '/')[-1] AS file_name,
    split_part(file_name, '_', 1) AS product_code, split_part(file_name, '_', 2) AS start_text,
    split_part(file_name, '_', 3) AS end_text, right(source_file, 5) AS suffix,
    length(source_file)::INT AS name_length, strpos(source_file, '/')::INT AS slash_position,
    replace(folder, '-', ' ') || ': ' || product_code AS label, md5(source_file) AS file_hash
FROM raw_reports
