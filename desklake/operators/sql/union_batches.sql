WITH records AS {{page_records}},
fields (entity, path, type) AS (VALUES
    ('users', 'id', 'bigint'), ('users', 'name', 'string'), ('users', 'role', 'string'),
    ('users', 'organization_id', 'bigint'), ('users', 'locale', 'string')
)
SELECT if(fetched_at < '2019-08-01', 'old_pages', 'new_pages') AS batch, v['id']::BIGINT AS id,
    v['name'] AS name, v['role'] AS role, v['organization_id']::BIGINT AS organization_id,
    if(fetched_at < '2019-08-01', NULL, v['locale']) AS locale, NULL::BIGINT AS run_id
FROM {{typed_records}}
UNION ALL
SELECT 'feed', id, name, role, NULL, NULL, run_id FROM user_feed
