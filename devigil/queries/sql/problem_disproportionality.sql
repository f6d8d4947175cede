WITH mentions AS (
    SELECT DISTINCT event_key, brand_name, problem
    FROM terms
    JOIN named_reports ON event_key = mdr_report_key
    WHERE side = 'product' AND problem != ''
), cells AS (
    SELECT DISTINCT brand_name, problem, count(*) OVER (PARTITION BY brand_name, problem) AS n_events,
        count(DISTINCT event_key) OVER (PARTITION BY brand_name) AS n_brand,
        count(*) OVER (PARTITION BY problem) - n_events AS n_other_events,
        count(DISTINCT event_key) OVER () - n_brand AS n_other
    FROM mentions
)
SELECT *, (n_events / n_brand) / (nullif(n_other_events, 0) / n_other) AS reporting_ratio
FROM cells
WHERE n_events >= 3 AND n_events * n_other >= 2 * n_other_events * n_brand
