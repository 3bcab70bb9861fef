WITH records AS {{snapshot_records}},
fields (entity, path, type) AS (VALUES
    ('tickets', 'id', 'bigint'),
    ('tickets', 'satisfaction_rating.id', 'bigint'),
    ('tickets', 'satisfaction_rating.score', 'string'),
    ('tickets', 'satisfaction_rating.comment', 'string'),
    ('tickets', 'satisfaction_rating.rated_at', 'timestamp')
)
SELECT pair_id, pos, v['id']::BIGINT AS ticket_id, v['satisfaction_rating.id']::BIGINT AS rating_id,
    v['satisfaction_rating.score'][:50] AS score, v['satisfaction_rating.comment'][:255] AS rating_comment,
    v['satisfaction_rating.rated_at']::TIMESTAMP AS rated_at
FROM {{typed_records}}
WHERE NOT malformed
