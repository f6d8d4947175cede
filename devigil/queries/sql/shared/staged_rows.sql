-- Every raw row with standard names and its lists of problems as text.
SELECT * EXCLUDE (texts), texts[1] AS patient_text, texts[2] AS product_text
FROM (
    SELECT *, list_transform(
        [patient[1].patient_problems, product_problems],
        lambda items: if(len(items) = 0, '', array_to_string(list_transform(items, lambda x: coalesce(x, '')), ', '))
    ) AS texts
    FROM named_rows
)
