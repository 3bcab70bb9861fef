WITH tickets AS {{live_tickets}},
months AS (
    SELECT unnest(generate_series(min(month_start), DATE '2020-03-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM tickets
),
closures AS (
    SELECT assignee_id, months.month_start,
        count(*) FILTER (date_trunc('month', resolved_at) = months.month_start) AS closed
    FROM months, tickets
    GROUP BY ALL
)
SELECT *, closed - lag(closed) OVER (PARTITION BY assignee_id ORDER BY month_start) AS closed_change FROM closures
