SELECT assignee_id, u.name AS agent_name, count(*) AS assigned, count(*) FILTER (is_resolved) AS closed,
    closed / assigned AS closure_rate
FROM {{live_tickets}} t LEFT JOIN {{current_users}} u ON u.id = t.assignee_id
GROUP BY 1, 2
