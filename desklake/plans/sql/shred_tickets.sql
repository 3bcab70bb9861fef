WITH records AS {{snapshot_records}},
fields AS (SELECT * FROM {{loaded_fields}} WHERE part = 'tickets')
SELECT pair_id, pos,
    v['id']::BIGINT AS id,
    v['url'][:255] AS url,
    v['external_id'][:255] AS external_id,
    v['created_at']::TIMESTAMP AS created_at,
    v['updated_at']::TIMESTAMP AS updated_at,
    v['generated_timestamp']::BIGINT AS generated_timestamp,
    v['type'][:50] AS type,
    v['subject'][:255] AS subject,
    v['raw_subject'][:255] AS raw_subject,
    v['description'] AS description,
    v['priority'][:50] AS priority,
    v['status'][:50] AS status,
    v['recipient'][:255] AS recipient,
    v['requester_id']::BIGINT AS requester_id,
    v['submitter_id']::BIGINT AS submitter_id,
    v['assignee_id']::BIGINT AS assignee_id,
    v['organization_id']::BIGINT AS organization_id,
    v['group_id']::BIGINT AS group_id,
    v['forum_topic_id']::BIGINT AS forum_topic_id,
    v['problem_id']::BIGINT AS problem_id,
    v['has_incidents']::BOOLEAN AS has_incidents,
    v['is_public']::BOOLEAN AS is_public,
    v['due_at']::TIMESTAMP AS due_at,
    v['custom_status_id']::BIGINT AS custom_status_id,
    v['brand_id']::BIGINT AS brand_id,
    v['allow_channelback']::BOOLEAN AS allow_channelback,
    v['allow_attachments']::BOOLEAN AS allow_attachments,
    v['from_messaging_channel']::BOOLEAN AS from_messaging_channel
FROM {{typed_records}}
WHERE NOT malformed
