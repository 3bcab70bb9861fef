WITH users AS {{current_users}}
SELECT t.id AS ticket_id, t.created_at::DATE AS created_date, date_trunc('week', t.created_at)::DATE AS week_start,
    month_start, status, priority, channel, is_resolved, resolved_at,
    reply AS reply_minutes, resolution AS resolution_minutes, metric_set.reopens AS reopens,
    group_id, (SELECT name[:255] FROM support_groups WHERE id = t.group_id) AS group_name,
    requester_id, (SELECT name[:255] FROM users WHERE id = t.requester_id) AS requester_name,
    submitter_id, (SELECT name[:255] FROM users WHERE id = t.submitter_id) AS submitter_name,
    assignee_id, (SELECT name[:255] FROM users WHERE id = t.assignee_id) AS assignee_name
FROM {{live_tickets}} t
