WITH records AS (
    SELECT *, coalesce(json_type(record, '$.metric_set') = 'OBJECT', false) AS has_metrics FROM {{page_records}}
),
fields AS (SELECT * FROM {{loaded_fields}} WHERE part = 'tickets' AND path IN ('id', 'updated_at', 'status'))
SELECT response_id, pos, export_id, page_no, v['id']::BIGINT AS id, v['updated_at']::TIMESTAMP AS updated_at,
    v['status'] AS status, has_metrics
FROM {{typed_records}}
