SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT id) AS tickets,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM (
    SELECT id, lag(lower(status)) OVER (PARTITION BY id ORDER BY updated_at) AS from_status,
        lower(status) AS to_status
    FROM {{ticket_versions}}
    WHERE status IS NOT NULL
)
WHERE from_status <> to_status
GROUP BY from_status, to_status
