WITH records AS {{snapshot_records}},
fields (entity, path, type) AS (VALUES
    ('tickets', 'id', 'bigint'), ('tickets', 'created_at', 'timestamp'), ('tickets', 'updated_at', 'timestamp'),
    ('tickets', 'status', 'string'), ('tickets', 'group_id', 'bigint'),
    ('tickets', 'satisfaction_rating.score', 'string')
),
tickets AS (
    SELECT v, lower(v['satisfaction_rating.score']) AS score
    FROM {{typed_records}}
    WHERE NOT malformed AND v['id'] IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY v['id'] ORDER BY v['updated_at']::TIMESTAMP DESC NULLS LAST, pair_id, pos
    ) = 1
)
SELECT v['group_id']::BIGINT AS group_id, date_trunc('month', v['created_at']::TIMESTAMP)::DATE AS month_start,
    count(*) FILTER (score IN ('offered', 'good', 'bad')) AS asked,
    count(*) FILTER (score IN ('good', 'bad')) AS rated, count(*) FILTER (score = 'good') AS good,
    rated / nullif(asked, 0) AS response_rate, good / nullif(rated, 0) AS satisfied
FROM tickets
WHERE lower(v['status']) IS DISTINCT FROM 'deleted'
GROUP BY 1, 2
