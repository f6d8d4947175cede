WITH seen AS (
    SELECT DISTINCT listing_id, updated_at, dense_rank() OVER (ORDER BY extracted_at DESC) AS age,
        md5(listing_id || strftime(updated_at, '|%Y-%m-%d %H:%M:%S.%f')) AS scd_id
    FROM device_listings
), pairs AS (
    SELECT listing_id, a.updated_at AS old_at, a.scd_id AS old_id, b.updated_at AS new_at, b.scd_id AS new_id
    FROM (SELECT * FROM seen WHERE age = 2) a
    FULL JOIN (SELECT * FROM seen WHERE age = 1) b USING (listing_id)
)
SELECT listing_id, 'insert' AS change_type, new_at AS effective_at, new_id AS scd_id
FROM pairs WHERE old_at IS NULL OR new_at > old_at
UNION ALL SELECT listing_id, 'update', new_at, old_id FROM pairs WHERE new_at > old_at
UNION ALL
SELECT listing_id, 'delete', (SELECT max(extracted_at) FROM device_listings), old_id FROM pairs WHERE new_at IS NULL
