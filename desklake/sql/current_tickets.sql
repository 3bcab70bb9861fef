-- The first arrival of each ticket's newest version, deleted tickets included.
SELECT * FROM ticket_feed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, seq) = 1
