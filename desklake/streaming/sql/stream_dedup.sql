SELECT id, updated_at, seq, status, priority
FROM ticket_feed
QUALIFY row_number() OVER (
    PARTITION BY id, updated_at ORDER BY fetched_at >= '2020-01-01', fetched_at >= '2020-03-01', seq
) = 1
