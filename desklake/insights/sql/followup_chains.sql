WITH RECURSIVE tickets AS (
    SELECT id,
        CASE WHEN via.source.rel = 'follow_up' AND via.source."from".ticket_id IN (SELECT id FROM ticket_feed)
             THEN via.source."from".ticket_id END AS parent_id
    FROM {{current_tickets}}
), descent AS (
    SELECT id, id AS root_id, 0 AS depth FROM tickets WHERE parent_id IS NULL
    UNION ALL
    SELECT tickets.id, root_id, depth + 1 FROM descent JOIN tickets ON tickets.parent_id = descent.id
)
SELECT id AS ticket_id, parent_id, root_id, depth, root_id IS NULL AS circular
FROM tickets LEFT JOIN descent USING (id)
