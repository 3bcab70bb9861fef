WITH states AS (
    SELECT lower(status) AS status, assignee_id, updated_at,
        lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS ended_at
    FROM {{ticket_versions}}
), days AS (
    SELECT unnest(generate_series(min(updated_at)::DATE, DATE '2020-03-31', INTERVAL 1 DAY))::DATE AS report_date
    FROM states
)
SELECT report_date, status, count(*) AS open_tickets, count(*) FILTER (assignee_id IS NULL) AS unassigned
FROM days JOIN states ON updated_at < report_date + 1 AND coalesce(ended_at, 'infinity') >= report_date + 1
WHERE status IS NULL OR status NOT IN ('solved', 'closed', 'deleted')
GROUP BY ALL
