SELECT DISTINCT md5(manufacturer_name) AS manufacturer_key, manufacturer_name FROM named_rows
