WITH weeks AS (
    SELECT brand_name, calendar_day - dayofweek(calendar_day)::INT AS week_start, count(*) AS n_events,
        sum(death + injury)::BIGINT AS n_serious
    FROM graded_reports
    WHERE calendar_day IS NOT NULL AND brand_name != 'Unknown'
    GROUP BY ALL
)
SELECT this.*, coalesce(sum(earlier.n_events), 0) / 8 AS baseline
FROM weeks this
LEFT JOIN weeks earlier ON earlier.brand_name = this.brand_name
    AND this.week_start - earlier.week_start BETWEEN 7 AND 56
GROUP BY ALL
HAVING this.n_events >= 5 AND this.n_events >= 3 * baseline
