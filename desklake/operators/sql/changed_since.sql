SELECT seq, id, created_at, updated_at, generated_timestamp, status
FROM ticket_feed
WHERE generated_timestamp >= 1546300800
