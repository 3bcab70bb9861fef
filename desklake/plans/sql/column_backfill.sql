WITH records AS (SELECT * FROM {{followed_records}} WHERE entity = 'tickets' AND complete),
stored AS (
    WITH fields AS {{loaded_fields}}
    SELECT response_id, pos, v['id']::BIGINT AS id, v['updated_at']::TIMESTAMP AS updated_at
    FROM {{typed_records}}
    WHERE NOT malformed AND v['id'] IS NOT NULL AND v['updated_at'] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, response_id, pos) = 1
),
added AS (
    WITH fields AS (
        SELECT 'tickets' AS entity, unnest(['string', 'string', 'timestamp']) AS type,
            unnest(['satisfaction_rating.score', 'routing.queue', 'satisfaction_rating.rated_at']) AS path
    )
    SELECT * FROM {{typed_records}}
)
SELECT id, updated_at, v['satisfaction_rating.score'][:50] AS rating_score, v['routing.queue'][:50] AS routing_queue,
    v['satisfaction_rating.rated_at']::TIMESTAMP AS rated_at, malformed::INTEGER AS bad_values
FROM stored JOIN added USING (response_id, pos)
