SELECT id AS ticket_id, created_at, status, priority, channel, group_id, assignee_id
FROM {{live_tickets}}
WHERE created_at >= '2019-04-01' AND created_at < '2020-01-01'
  AND priority IN ('urgent', 'high', 'normal') AND channel IN ('email', 'web', 'chat')
  AND list_has_any(tags, ['vpn', 'login', 'vip'])
