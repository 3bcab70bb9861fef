WITH sides AS (
    SELECT id, fetched_at >= '2020-01-01' AS incoming,
        {'email': email[:255], 'name': name[:255], 'phone': phone[:50], 'photo_url': photo.content_url[:255],
         'role': role[:50], 'active': active, 'last_login_at': last_login_at} AS content
    FROM user_feed
    QUALIFY row_number() OVER (PARTITION BY id, incoming ORDER BY seq DESC) = 1
)
SELECT id, unnest(coalesce(batch.content, held.content)),
    CASE WHEN held.content IS NULL THEN 'inserted'
         WHEN batch.content IS NULL THEN 'kept'
         WHEN batch.content IS NOT DISTINCT FROM held.content THEN 'unchanged'
         ELSE 'updated' END AS action
FROM (SELECT * FROM sides WHERE NOT incoming) held
FULL JOIN (SELECT * FROM sides WHERE incoming) batch USING (id)
