WITH tickets AS (SELECT * FROM {{live_tickets}} WHERE created_at IS NOT NULL),
days AS (
    SELECT unnest(generate_series(min(created_at)::DATE, DATE '2020-03-31', INTERVAL 1 DAY))::DATE AS report_date
    FROM tickets
)
SELECT report_date, group_id,
    count(*) FILTER (created_at < report_date + 1 AND (NOT is_resolved OR resolved_at >= report_date + 1)) AS backlog
FROM days, tickets
GROUP BY ALL
