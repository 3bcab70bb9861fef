-- The first arrival of each version of each ticket.
SELECT * FROM ticket_feed
QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY seq) = 1
