WITH target AS (
    SELECT column_name, lower(column_type) AS type, n
    FROM (DESCRIBE event_register)
    JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM event_register) ON COLUMNS(*) INTO NAME column_name VALUE n)
        USING (column_name)
), batch AS (
    SELECT column_name, lower(column_type) AS type, n
    FROM (DESCRIBE event_changes)
    JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM event_changes) ON COLUMNS(*) INTO NAME column_name VALUE n)
        USING (column_name)
    WHERE column_name != 'change_id'
)
SELECT column_name,
    CASE WHEN target.type IS NULL THEN 'added' WHEN batch.type IS NULL THEN 'removed' ELSE 'retyped' END AS difference,
    replace(replace(target.type, 'varchar', 'string'), 'integer', 'int') AS target_type,
    replace(replace(batch.type, 'varchar', 'string'), 'integer', 'int') AS batch_type,
    coalesce(target.n, 0) AS target_values, coalesce(batch.n, 0) AS batch_values
FROM target
FULL JOIN batch USING (column_name)
WHERE target.type IS DISTINCT FROM batch.type
