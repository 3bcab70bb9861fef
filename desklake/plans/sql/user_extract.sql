WITH records AS {{followed_records}},
fields AS (SELECT 'users' AS entity, 'string' AS type, unnest(['id', 'name', 'email', 'role']) AS path)
SELECT export_id, page_no, pos, v['id'] AS id, v['name'] AS name, v['email'] AS email, v['role'] AS role, complete
FROM {{typed_records}}
