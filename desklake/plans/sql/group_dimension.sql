WITH tickets AS {{current_tickets}}
SELECT known.id, g.name[:255] AS name, g.id IS NOT NULL AS listed,
    (SELECT count(*) FROM tickets WHERE group_id = known.id) AS tickets
FROM (SELECT id FROM support_groups UNION SELECT group_id FROM tickets WHERE group_id IS NOT NULL) known
LEFT JOIN support_groups g ON g.id = known.id
