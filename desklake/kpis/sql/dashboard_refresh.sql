WITH tickets AS {{live_tickets}}
SELECT 'view_executive' AS table_name,
    greatest(date_diff('month', min(created_at), DATE '2020-04-01'), 0) AS row_count FROM tickets
UNION ALL SELECT 'view_operations', count(*) FROM (SELECT DISTINCT channel FROM tickets)
UNION ALL SELECT 'view_agent', count(*) FROM (SELECT DISTINCT assignee_id FROM tickets)
UNION ALL SELECT 'view_efficiency', count(*) FROM (SELECT DISTINCT group_id FROM tickets)
UNION ALL SELECT 'view_analytics', count(*) FROM (SELECT DISTINCT tag, month_start FROM {{tagged_tickets}})
