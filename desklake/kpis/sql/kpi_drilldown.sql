SELECT CASE WHEN grouping(group_id) = 1 THEN 'total' WHEN grouping(assignee_id) = 1 THEN 'group' ELSE 'agent' END
        AS level,
    group_id, assignee_id, count(*) AS tickets, count(*) FILTER (NOT is_resolved) AS open_tickets,
    avg(reply) AS mean_reply, avg(resolution) AS mean_resolution
FROM {{live_tickets}}
GROUP BY ROLLUP (group_id, assignee_id)
