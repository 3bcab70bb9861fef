WITH records AS (SELECT * FROM {{followed_records}} WHERE complete),
fields AS (SELECT 'tickets' AS entity, 'string' AS type, unnest(['id', 'updated_at', 'status']) AS path)
SELECT export_id, page_no, pos, v['id'] AS id, v['updated_at'] AS updated_at, v['status'] AS status,
    count(*) OVER (PARTITION BY export_id, v['id'], v['updated_at']) AS copies
FROM {{typed_records}}
QUALIFY row_number() OVER (PARTITION BY export_id, v['id'], v['updated_at'] ORDER BY page_no, pos) = 1
