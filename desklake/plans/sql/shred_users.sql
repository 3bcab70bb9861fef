WITH records AS {{snapshot_records}},
fields AS (SELECT * FROM {{loaded_fields}} WHERE part = 'users')
SELECT pair_id, pos, v['id']::BIGINT AS id, v['email'][:255] AS email, v['name'][:255] AS name,
    v['phone'][:50] AS phone, v['photo.content_url'][:255] AS photo_url, v['role'][:50] AS role,
    v['active']::BOOLEAN AS active, v['last_login_at']::TIMESTAMP AS last_login_at
FROM {{typed_records}}
WHERE NOT malformed
