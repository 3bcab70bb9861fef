WITH tickets AS (SELECT id, requester_id, created_at, list_distinct(tags) AS tags FROM {{live_tickets}})
SELECT t.id AS ticket_id, t.requester_id, p.id AS previous_ticket_id,
    date_sub('second', p.created_at, t.created_at) AS gap_seconds,
    len(list_intersect(t.tags, p.tags))::INTEGER AS shared_tags
FROM tickets t
JOIN tickets p ON p.requester_id = t.requester_id
    AND p.created_at BETWEEN t.created_at - INTERVAL 168 HOUR AND t.created_at
WHERE (p.created_at < t.created_at OR p.id < t.id) AND list_has_any(t.tags, p.tags)
QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY p.created_at DESC, p.id DESC) = 1
