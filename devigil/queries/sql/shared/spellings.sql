-- Every brand and manufacturer as written, in the raw table or in a landed file.
SELECT 'brand' AS kind, device[1].brand_name AS spelling FROM raw_reports
UNION SELECT 'manufacturer', device[1].manufacturer_d_name FROM raw_reports
UNION SELECT 'brand', report ->> '$.device[0].brand_name' FROM landed_reports
UNION SELECT 'manufacturer', report ->> '$.device[0].manufacturer_d_name' FROM landed_reports
