WITH records AS {{followed_records}},
fields AS (SELECT 'tickets' AS entity, 'string' AS type, unnest(['id', 'updated_at']) AS path),
versions AS (SELECT DISTINCT export_id, v['id'], v['updated_at'] FROM {{typed_records}}),
chains AS (
    SELECT entity, export_id, complete, sum(len(elements))::BIGINT AS listed FROM {{followed_pages}} GROUP BY ALL
)
SELECT e.export_id,
    CASE WHEN t.complete IS NOT TRUE THEN 'tickets_failed'
         WHEN u.complete IS NULL THEN 'users_failed'
         WHEN NOT u.complete THEN 'users_partial'
         ELSE 'complete' END AS outcome,
    CASE WHEN t.complete THEN (SELECT count(*) FROM versions WHERE export_id = e.export_id) END AS ticket_records,
    CASE WHEN t.complete THEN u.listed END AS user_records
FROM (SELECT export_id FROM ticket_pages UNION SELECT export_id FROM user_pages) e
LEFT JOIN chains t ON t.export_id = e.export_id AND t.entity = 'tickets'
LEFT JOIN chains u ON u.export_id = e.export_id AND u.entity = 'users'
