WITH records AS {{page_records}},
fields AS {{loaded_fields}},
sound AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at >= '2020-01-01', response_id, pos) AS arrival
    FROM {{typed_records}}
    WHERE NOT malformed AND v['id'] IS NOT NULL
),
tickets AS (
    SELECT v FROM sound WHERE entity = 'tickets' AND v['updated_at'] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY v['id'] ORDER BY v['updated_at']::TIMESTAMP DESC, arrival) = 1
),
users AS (
    SELECT v FROM sound WHERE entity = 'users'
    QUALIFY row_number() OVER (PARTITION BY v['id'] ORDER BY arrival DESC) = 1
)
SELECT t.v['id']::BIGINT AS id, t.v['updated_at']::TIMESTAMP AS updated_at, t.v['status'][:50] AS status,
    t.v['priority'][:50] AS priority, t.v['requester_id']::BIGINT AS requester_id, u.v['name'][:255] AS requester_name
FROM tickets t LEFT JOIN users u ON u.v['id'] = t.v['requester_id']
