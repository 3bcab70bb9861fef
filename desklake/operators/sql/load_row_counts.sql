WITH tickets AS {{current_tickets}}
SELECT unnest(['tickets', 'ticket_metrics', 'via']) AS table_name, (SELECT count(*) FROM tickets) AS row_count
UNION ALL
SELECT 'tags', count(*) FROM (SELECT unnest(tags) FROM tickets)
UNION ALL
SELECT 'users', count(DISTINCT id) FROM user_feed
