WITH tickets AS (
    SELECT *, CASE WHEN NOT is_resolved AND metric_set IS NOT NULL THEN age_minutes END AS waiting
    FROM {{live_tickets}}
    WHERE created_at IS NOT NULL
), months AS (
    SELECT first_day, first_day + INTERVAL 1 MONTH AS month_end
    FROM (
        SELECT unnest(generate_series(min(month_start), DATE '2020-03-01', INTERVAL 1 MONTH))::DATE AS first_day
        FROM tickets
    )
)
SELECT first_day AS month_start,
    count(*) FILTER (tickets.month_start = first_day) AS created,
    count(*) FILTER (resolved_at >= first_day AND resolved_at < month_end) AS resolved,
    count(*) FILTER (created_at < month_end AND (NOT is_resolved OR resolved_at >= month_end)) AS backlog,
    avg(CASE WHEN reply <= reply_target THEN 1 WHEN coalesce(reply, waiting) > reply_target THEN 0 END)
        FILTER (tickets.month_start = first_day) AS reply_compliance,
    avg(CASE WHEN resolution <= resolution_target THEN 1
             WHEN coalesce(resolution, waiting) > resolution_target THEN 0 END)
        FILTER (tickets.month_start = first_day) AS resolution_compliance
FROM months, tickets
GROUP BY first_day
