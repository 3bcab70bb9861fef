WITH records AS (SELECT * FROM {{followed_records}} WHERE complete),
fields AS (
    SELECT 'tickets' AS entity, unnest(['string', 'string', 'bigint']) AS type,
        unnest(['id', 'updated_at', 'generated_timestamp']) AS path
),
typed AS (
    SELECT export_id, page_no, pos, v['id'] AS id, v['updated_at'] AS updated_at,
        v['generated_timestamp']::BIGINT AS generated_timestamp
    FROM {{typed_records}}
),
started AS (
    SELECT *, greatest(
        1546300800, (SELECT max(generated_timestamp) FROM typed earlier WHERE earlier.export_id < typed.export_id)
    ) AS start_cursor
    FROM typed
)
SELECT *, max(generated_timestamp) OVER (PARTITION BY export_id) AS end_cursor
FROM started
WHERE generated_timestamp >= start_cursor
QUALIFY row_number() OVER (PARTITION BY export_id, id, updated_at ORDER BY page_no, pos) = 1
