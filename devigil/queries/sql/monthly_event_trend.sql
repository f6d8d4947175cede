WITH months AS (
    SELECT date_trunc('month', day) AS start, coalesce(event_type, 'Unknown') AS event_type, count(*) AS n_events
    FROM current_reports
    WHERE day BETWEEN '2020-01-01' AND '2025-12-05'
    GROUP BY ALL
)
SELECT year(this.start)::INT AS year, month(this.start)::INT AS month, this.event_type, this.n_events,
    coalesce(previous.n_events, 0) AS n_previous_month
FROM months this
LEFT JOIN months previous ON previous.event_type = this.event_type AND previous.start = this.start - INTERVAL 1 MONTH
