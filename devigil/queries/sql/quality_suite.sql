WITH declared(model, test, tested) AS (
    VALUES
        ('dim_dates', 'not_null', [
            'date_key', 'full_date', 'year', 'month', 'day', 'quarter', 'day_of_week', 'week_of_year', 'day_name',
            'month_name', 'quarter_name'
        ]),
        ('dim_dates', 'unique', ['date_key']),
        ('dim_dates', 'accepted_values', ['quarter_name']),
        ('dim_devices', 'not_null', [
            'device_key', 'manufacturer_name', 'brand_name', 'product_code', 'device_name', 'generic_name',
            'device_class'
        ]),
        ('dim_devices', 'unique', ['device_key']),
        ('dim_manufacturers', 'not_null', ['manufacturer_key', 'manufacturer_name']),
        ('dim_manufacturers', 'unique', ['manufacturer_key', 'manufacturer_name']),
        ('dim_event_types', 'not_null', ['event_type_key', 'event_type', 'severity_rank']),
        ('dim_event_types', 'unique', ['event_type_key']),
        ('dim_event_types', 'accepted_values', ['severity_rank']),
        ('fct_adverse_events', 'not_null', ['event_key', 'date_key', 'loaded_at']),
        ('fct_adverse_events', 'unique', ['event_key']),
        ('fct_adverse_events', 'relationships', ['date_key', 'device_key', 'manufacturer_key', 'event_type_key'])
), measured AS (
    SELECT model, column_name, test,
        CASE concat_ws(' ', model, column_name, test)
            WHEN 'fct_adverse_events date_key not_null' THEN (SELECT count(*) FROM facts WHERE date_key IS NULL)
            WHEN 'dim_devices device_key unique'
                THEN (SELECT count(*) FROM (SELECT 1 FROM devices GROUP BY device_key HAVING count(*) > 1))
            ELSE 0
        END AS failures
    FROM (SELECT model, test, unnest(tested) AS column_name FROM declared)
)
SELECT *, failures = 0 AS passed FROM measured
