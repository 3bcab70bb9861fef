-- The path and type of each field that the warehouse loads, by entity and table.
SELECT entity, part, type, prefix || unnest(keys) AS path
FROM (VALUES
    ('tickets', 'tickets', 'bigint', '', ['id', 'generated_timestamp', 'requester_id', 'submitter_id',
        'assignee_id', 'organization_id', 'group_id', 'forum_topic_id', 'problem_id', 'custom_status_id',
        'brand_id']),
    ('tickets', 'tickets', 'timestamp', '', ['created_at', 'updated_at', 'due_at']),
    ('tickets', 'tickets', 'boolean', '', ['has_incidents', 'is_public', 'allow_channelback',
        'allow_attachments', 'from_messaging_channel']),
    ('tickets', 'tickets', 'string', '', ['url', 'external_id', 'type', 'subject', 'raw_subject',
        'description', 'priority', 'status', 'recipient']),
    ('tickets', 'metrics', 'bigint', 'metric_set.', ['ticket_id']),
    ('tickets', 'metrics', 'string', 'metric_set.', ['url']),
    ('tickets', 'metrics', 'int', 'metric_set.', ['assignee_stations', 'group_stations', 'reopens', 'replies']),
    ('tickets', 'metrics', 'timestamp', 'metric_set.', ['created_at', 'updated_at', 'assigned_at',
        'initially_assigned_at', 'assignee_updated_at', 'requester_updated_at', 'status_updated_at',
        'latest_comment_added_at', 'solved_at']),
    ('tickets', 'metrics', 'int', 'metric_set.reply_time_in_minutes.', ['business', 'calendar']),
    ('tickets', 'metrics', 'int', 'metric_set.first_resolution_time_in_minutes.', ['business', 'calendar']),
    ('tickets', 'metrics', 'int', 'metric_set.full_resolution_time_in_minutes.', ['business', 'calendar']),
    ('tickets', 'metrics', 'int', 'metric_set.agent_wait_time_in_minutes.', ['business', 'calendar']),
    ('tickets', 'metrics', 'int', 'metric_set.requester_wait_time_in_minutes.', ['business', 'calendar']),
    ('tickets', 'metrics', 'int', 'metric_set.on_hold_time_in_minutes.', ['business', 'calendar']),
    ('tickets', 'via', 'bigint', 'via.', ['source.from.ticket_id']),
    ('tickets', 'via', 'string', 'via.', ['channel', 'source.rel', 'source.from.name', 'source.from.address',
        'source.from.channel', 'source.from.subject', 'source.to.name', 'source.to.address']),
    ('users', 'users', 'bigint', '', ['id']),
    ('users', 'users', 'string', '', ['email', 'name', 'phone', 'photo.content_url', 'role']),
    ('users', 'users', 'boolean', '', ['active']),
    ('users', 'users', 'timestamp', '', ['last_login_at'])
) AS listed (entity, part, type, prefix, keys)
