SELECT id, updated_at, seq, run_id, generated_timestamp, status, priority,
    count(*) OVER (PARTITION BY id, updated_at) AS copies
FROM ticket_feed
QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY seq) = 1
