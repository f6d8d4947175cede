-- Each spelling with the first rule that matches it and its standard name.
SELECT kind, spelling, rule_id,
    CASE
        WHEN kind = 'manufacturer' THEN if(rule_id IS NULL, trim(spelling, ' '), standard_name)
        WHEN rule_id IS NOT NULL OR coalesce(trim(spelling, ' '), '') = '' THEN coalesce(standard_name, 'Unknown')
        ELSE array_to_string(list_transform(
            regexp_extract_all(lower(trim(spelling, ' ')), '(?s)(?:[a-z0-9'']|[^\x00-\x7f])+|.'),
            lambda word: upper(word[1]) || word[2:]
        ), '')
    END AS name
FROM spellings
LEFT JOIN name_rules ON applies_to = kind
    AND (kind = 'manufacturer' OR trim(spelling, ' ') != '')
    AND if(ignore_case, lower(spelling), spelling)
        LIKE regexp_replace(if(ignore_case, lower(pattern), pattern), '[!_]', '!\0', 'g') ESCAPE '!'
QUALIFY row_number() OVER (PARTITION BY kind, spelling ORDER BY rule_id) = 1
