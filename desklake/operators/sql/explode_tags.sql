SELECT id AS ticket_id, unnest(tags)[:255] AS tag FROM {{current_tickets}}
